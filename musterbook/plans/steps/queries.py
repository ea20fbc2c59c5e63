"""Individual staffing pipeline steps, for inspecting each step's output on the full table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators import cleaning, people, reports, seating
from musterbook.operators.catalog import explode_slots, filter_shifts_with_capacity
from musterbook.plans import EVENT, RUN_TIME
from musterbook.schemas import PERSON_KEY, SHIFT_KEY
from musterbook.scratch import checkpoint
from musterbook.sources.tables import Tables


def filter_claimed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop placeholder rows for unclaimed spots from the raw export."""
    return cleaning.filter_claimed(Tables(spark, data_dir).export)


def tag_event(spark: SparkSession, data_dir: str, event: str = EVENT) -> DataFrame:
    """Add the event name to claimed signups."""
    tagged = cleaning.tag_event(filter_claimed(spark, data_dir), event)
    return tagged.select("src_ord", "event", "task", "who")


def fill_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names in claimed signups with a single space."""
    filled = cleaning.fill_missing_names(filter_claimed(spark, data_dir))
    return filled.select("src_ord", "who", "first_name", "last_name")


def fill_missing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing emails in claimed signups with ``NONE``."""
    filled = cleaning.fill_missing_email(filter_claimed(spark, data_dir))
    return filled.select("src_ord", "who", "email")


def project_signups(
    spark: SparkSession, data_dir: str, event: str = EVENT
) -> DataFrame:
    """Project cleaned signups to the 22 report columns."""
    return reports.project_signups(Tables(spark, data_dir).located, event)


def classify_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each signup's venue by applying the venue rules to its task."""
    return Tables(spark, data_dir).located.select("src_ord", "task", "location")


def split_signup_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each signup's timestamp string into date and time."""
    claimed = Tables(spark, data_dir).claimed
    return claimed.select("src_ord", "signup_raw", "signup_date", "signup_time")


def derive_person_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a stable person ID for each signup."""
    with_person_id = cleaning.derive_person_id(Tables(spark, data_dir).claimed)
    return with_person_id.select("src_ord", "person_id", *PERSON_KEY)


def parse_shift_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signup's shift date, with start and end times as minutes after midnight."""
    return Tables(spark, data_dir).claimed.select(
        "src_ord", "shift_date", "start_min", "end_min"
    )


def format_shift_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each signup's start and end times as padded strings."""
    formatted = cleaning.format_shift_times(Tables(spark, data_dir).claimed)
    return formatted.select("src_ord", "start_time", "end_time")


def shift_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours between each signup's start and end times."""
    with_duration = cleaning.shift_duration(Tables(spark, data_dir).claimed)
    return with_duration.select("src_ord", "start_min", "end_min", "duration_hours")


def build_match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-column join key that matches each signup to a shift."""
    return Tables(spark, data_dir).signups.select("src_ord", *SHIFT_KEY)


def title_case_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each catalog location to title case, as shown on the roster."""
    return seating.title_case_location(Tables(spark, data_dir).shifts).select(
        "src_ord", "location"
    )


def rank_within_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signup's queue position within its shift."""
    ranked = seating.rank_within_shift(Tables(spark, data_dir).signups)
    return ranked.select("src_ord", *SHIFT_KEY, "seat")


def union_filled_and_open(
    spark: SparkSession, data_dir: str, event: str = EVENT
) -> DataFrame:
    """Union filled and open slots, using nulls for columns missing on either side."""
    tables = Tables(spark, data_dir)
    queue = reports.settle_queue(tables.signups, tables.catalog)
    roster = reports.build_roster(queue, tables.catalog)
    return reports.union_filled_and_open(roster, event).select(
        "shift_ord",
        "slot_no",
        "signup_ord",
        "event",
        "task",
        "who",
        "hours",
        "website_updated",
    )


def distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct person IDs."""
    return people.aggregate_per_person(Tables(spark, data_dir).claimed).select(
        "person_id"
    )


def hours_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reported hours per person."""
    return people.aggregate_per_person(
        Tables(spark, data_dir).claimed, "hours_worked"
    ).drop("email", "who")


def shifts_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's signups that have reported hours."""
    return people.aggregate_per_person(
        Tables(spark, data_dir).claimed, "num_shifts"
    ).drop(*PERSON_KEY)


def comments_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each person's comments in export order."""
    return people.aggregate_per_person(
        Tables(spark, data_dir).claimed, "comments"
    ).drop(*PERSON_KEY)


def join_hours_and_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the per-person hour totals and shift counts."""
    return people.join_hours_and_shifts(
        hours_per_person(spark, data_dir), shifts_per_person(spark, data_dir)
    )


def earliest_signup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest signup date per person and signup time of day."""
    return people.earliest_signup_date(Tables(spark, data_dir).claimed)


def first_signup_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest signup for each email."""
    return people.first_signup_per_email(Tables(spark, data_dir).claimed)


def stamp_last_updated(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Add the run timestamp to the shirt counts."""
    counts = people.shirt_counts(Tables(spark, data_dir).claimed)
    return reports.stamp_last_updated(counts, run_time)


def _load_slot_usage(tables: Tables) -> DataFrame:
    return seating.compute_slot_usage(tables.signups, tables.catalog)
