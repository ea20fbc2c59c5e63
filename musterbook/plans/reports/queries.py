"""Report and validation queries for the staffing pipeline."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators import people, reports, seating, venues
from musterbook.plans import EVENT, RUN_TIME
from musterbook.schemas import SHIFT_KEY
from musterbook.scratch import materialize_concurrently, checkpoint
from musterbook.sources.tables import Tables


def checkin_roster(
    spark: SparkSession, data_dir: str, event: str = EVENT, visible_only: bool = False
) -> DataFrame:
    """Return the check-in roster: every slot and its assigned volunteer, in schedule order."""
    tables = Tables(spark, data_dir)
    signups = reports.prepare_for_reports(tables.export, tables.rules)
    signups = reports.stage_signups(signups)
    catalog = checkpoint(tables.catalog)
    roster = reports.build_roster(reports.settle_queue(signups, catalog), catalog)
    return reports.checkin_roster(roster, event, visible_only)


def signup_log(
    spark: SparkSession, data_dir: str, event: str = EVENT, visible_only: bool = False
) -> DataFrame:
    """Return all claimed signups, cleaned and ordered by signup time."""
    tables = Tables(spark, data_dir)
    signups = reports.stage_signups(
        reports.prepare_for_reports(tables.export, tables.rules)
    )
    return reports.signup_log(signups, event, visible_only)


def unmatched_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signups without a slot and the reason, so the volunteers can be notified."""
    tables = Tables(spark, data_dir)
    return reports.unmatched_signups(
        seating.queue_signups(tables.signups, tables.catalog)
    )


def workload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours, shifts and comments per person, in descending order of workload."""
    return reports.workload_report(Tables(spark, data_dir).claimed)


def workload_averages(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the average workload per volunteer, with the run timestamp."""
    averages = people.workload_averages(Tables(spark, data_dir).claimed)
    return reports.stamp_last_updated(averages, run_time)


def shirt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by requested shirt size."""
    return people.shirt_counts(Tables(spark, data_dir).claimed)


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts deduplicated by email, oldest first so new contacts appear last."""
    return reports.contact_list(Tables(spark, data_dir).claimed)


def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person with their ID and signup count."""
    return people.aggregate_per_person(
        Tables(spark, data_dir).claimed, "signups", "first_ord"
    )


def expand_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog into an empty roster with one row per slot."""
    return reports.build_slot_list(Tables(spark, data_dir).catalog)


def assign_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signup's queue position and assigned slot."""
    tables = Tables(spark, data_dir)
    assignments = seating.assign_seats(tables.signups, tables.catalog)
    return assignments.select("src_ord", *SHIFT_KEY, "seat", "shift_ord", "slot_no")


def classify_task_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue rule applied to each task, to find gaps and overlaps in the rules."""
    tables = Tables(spark, data_dir)
    return venues.classify_task_venues(tables.claimed, tables.rules)
