"""Cleaning of the raw export into typed signups. All steps are row-wise, so none shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, sha2, to_json, year

from musterbook.functions import times
from musterbook.functions.text import finite_or_null, fold, normalize, word
from musterbook.operators.rows import with_columns_evaluated_once
from musterbook.operators.venues import VenueRules
from musterbook.schemas import PERSON_KEY, SHIFT_KEY

# Placeholders shown in reports for a missing name or email.
BLANK_NAME = " "
NO_EMAIL = "NONE"


def clean_signups(export_df: DataFrame) -> DataFrame:
    """Return claimed signups with defaults filled in and dates, shift times and timestamps parsed.

    Adds ``start_min``, ``end_min``, ``signup_date``, ``signup_time``, ``signed_at`` and
    ``season``. Non-finite hours become null. Unused columns are pruned, so they add no cost.
    """
    claimed_df = fill_missing_email(fill_missing_names(filter_claimed(export_df)))
    return split_signup_timestamp(parse_shift_times(claimed_df)).withColumns(
        {
            "hours": finite_or_null("hours"),
            "signed_at": times.parse_moment("signup_raw"),
            "season": year("shift_date"),
        }
    )


def prepare_signups(export_df: DataFrame, rules: VenueRules) -> DataFrame:
    """Clean signups and add the venue and shift key needed for slot assignment."""
    return build_match_key(clean_signups(export_df), rules)


def filter_claimed(export_df: DataFrame) -> DataFrame:
    """Drop the placeholder rows that the site exports for unclaimed spots."""
    return export_df.filter("who IS NOT NULL")


def tag_event(signups_df: DataFrame, event: str) -> DataFrame:
    """Add the event name as the ``event`` column."""
    return signups_df.withColumn("event", lit(event))


def fill_missing_names(signups_df: DataFrame) -> DataFrame:
    """Replace a missing first or last name with one space."""
    return signups_df.fillna(BLANK_NAME, ["first_name", "last_name"])


def fill_missing_email(signups_df: DataFrame) -> DataFrame:
    """Replace a missing email with ``NONE``."""
    return signups_df.fillna(NO_EMAIL, ["email"])


def split_signup_timestamp(signups_df: DataFrame) -> DataFrame:
    """Split ``signup_raw`` into date and time strings; a third token, such as ``PM``, is dropped."""
    return signups_df.withColumns(
        {"signup_date": word("signup_raw", 0), "signup_time": word("signup_raw", 1)}
    )


def derive_person_id(signups_df: DataFrame) -> DataFrame:
    """Add a deterministic ``person_id`` derived only from the email and names.

    The four values are hashed as a JSON array, so a separator in a name cannot cause a collision.
    """
    return signups_df.withColumn("person_id", sha2(to_json(array(*PERSON_KEY)), 256))


def add_normalized_email(export_df: DataFrame) -> DataFrame:
    """Add ``address``, the trimmed and case-folded email. Call this before filling in defaults."""
    return with_columns_evaluated_once(export_df, {"address": normalize("email")})


def parse_shift_times(df: DataFrame) -> DataFrame:
    """Parse ``shift_date`` as a date, and add the start and end times as minutes after midnight."""
    return df.withColumns(
        {
            "shift_date": times.parse_date("shift_date"),
            "start_min": times.parse_clock("start_time"),
            "end_min": times.parse_clock("end_time"),
        }
    )


def format_shift_times(df: DataFrame) -> DataFrame:
    """Normalize the start and end times to one padded format, regardless of the input format."""
    return df.withColumns(
        {
            "start_time": times.format_clock("start_min"),
            "end_time": times.format_clock("end_min"),
        }
    )


def shift_duration(df: DataFrame) -> DataFrame:
    """Add ``duration_hours``, the absolute difference between the start and end times."""
    return df.withColumn(
        "duration_hours", times.abs_time_diff_hours("start_min", "end_min")
    )


def build_match_key(df: DataFrame, rules: VenueRules | None = None) -> DataFrame:
    """Add the remaining shift key columns to parsed rows.

    Signups derive their location from ``rules``; catalog rows already have a ``location`` column.
    """
    parsed_df = with_columns_evaluated_once(
        df, {name: col(name) for name in ("shift_date", "start_min")}
    )
    if rules is None:
        return with_columns_evaluated_once(
            parsed_df, {"location_key": fold("location"), "task_key": fold("task")}
        )
    return with_columns_evaluated_once(
        rules.classify(parsed_df), {"task_key": fold("task")}
    )


def filter_valid_shift_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any shift key column."""
    return df.dropna(subset=list(SHIFT_KEY))


def to_time_spans(df: DataFrame) -> DataFrame:
    """Add ``span_start`` and ``span_end`` in epoch minutes, keeping rows with a non-empty interval.

    The end is exclusive, and falls on the next day if the end time is before the start time.
    """
    start = times.to_epoch_minutes("shift_date", "start_min")
    bounds = {
        "span_start": start,
        "span_end": start + times.duration_minutes("start_min", "end_min"),
    }
    return with_columns_evaluated_once(df, bounds).filter("span_end IS NOT NULL")
