"""Per-volunteer schedules: conflicts, continuous duty periods, confirmed hours and itineraries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from musterbook.functions.times import format_date, epoch_minutes_to_timestamp
from musterbook.operators import intervals, seating
from musterbook.operators.cleaning import (
    format_shift_times,
    filter_valid_shift_keys,
    to_time_spans,
)
from musterbook.operators.ordering import PAGE_ROWS, paginate
from musterbook.schemas import PERSON_KEY
from musterbook.scratch import checkpoint

_CHRONOLOGICAL_ORDER = ("shift_date", "start_min", "src_ord")
_SEATED_SHIFTS_SQL = (
    "CAST(size(array_remove(items.seated, false)) AS bigint) AS seated_shifts"
)


def double_bookings(claimed_signups: DataFrame) -> DataFrame:
    """Return each person's overlapping signups with overlap counts. Adjacent shifts don't count."""
    return (
        intervals.count_overlaps(_spans(claimed_signups), PERSON_KEY, "src_ord")
        .withColumnRenamed("overlaps", "clashes")
        .filter("clashes > 0")
        .select(
            "src_ord",
            "who",
            epoch_minutes_to_timestamp("span_start").alias("starts_at"),
            epoch_minutes_to_timestamp("span_end").alias("ends_at"),
            "clashes",
        )
    )


def duty_stretches(claimed_signups: DataFrame, max_gap_minutes: int = 15) -> DataFrame:
    """Sessionize each person's shifts across short gaps. ``duty_minutes`` counts overlaps once."""
    return (
        intervals.label_runs(
            _spans(claimed_signups), PERSON_KEY, "src_ord", max_gap_minutes
        )
        .groupBy(*PERSON_KEY, "run_start")
        .agg(
            F.min("src_ord").alias("first_ord"),
            F.max("span_end").alias("run_end"),
            count("*").alias("signups"),
            F.sum("newly_covered").alias("duty_minutes"),
        )
        .select(
            "first_ord",
            "who",
            epoch_minutes_to_timestamp("run_start").alias("starts_at"),
            epoch_minutes_to_timestamp("run_end").alias("ends_at"),
            "signups",
            "duty_minutes",
        )
    )


def build_conflict_free_schedule(claimed_signups: DataFrame) -> DataFrame:
    """Select each person's largest non-overlapping set of signups; report what blocks the rest."""
    schedule = intervals.select_non_overlapping(
        _spans(claimed_signups), PERSON_KEY, "src_ord"
    )
    return schedule.select("src_ord", "kept", "blocked_by")


def service_records(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute confirmed hours per person and season.

    Hours come from the start and end times of seated signups with a check-in. Overlaps count once.
    """
    attended = seating.queue_signups(filter_valid_shift_keys(signups), catalog).filter(
        "seated AND checkin_raw IS NOT NULL"
    )
    group_cols = [*PERSON_KEY, "season"]
    spans = to_time_spans(attended).select(
        "src_ord", *group_cols, "shift_date", "span_start", "span_end"
    )
    return (
        intervals.label_runs(checkpoint(spans), group_cols, "src_ord", max_gap=0)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("shifts"),
            F.min("shift_date").alias("first_day"),
            F.max("shift_date").alias("last_day"),
            expr("sum(newly_covered) / 60 AS confirmed_hours"),
        )
    )


def itinerary_pages(
    signups: DataFrame, catalog: DataFrame, page_size: int = PAGE_ROWS
) -> DataFrame:
    """Return a paginated, chronological schedule per person and season, with seating status."""
    valid_signups = filter_valid_shift_keys(signups)
    group_cols = [*PERSON_KEY, "season"]
    pages = paginate(
        _entries(valid_signups, catalog),
        group_cols,
        _CHRONOLOGICAL_ORDER,
        "entry",
        page_size,
        valid_signups,
    )
    return pages.selectExpr(
        *group_cols, "page", _SEATED_SHIFTS_SQL, "items AS itinerary"
    )


def build_volunteer_itineraries(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per person and season containing the full schedule.

    Each schedule must fit within Spark's 2 GB row limit; otherwise use :func:`itinerary_pages`.
    """
    sorted_entries_sql = f"sort_array(collect_list(struct({', '.join(_CHRONOLOGICAL_ORDER)}, entry))).entry AS items"
    return (
        _entries(filter_valid_shift_keys(signups), catalog)
        .groupBy(*PERSON_KEY, "season")
        .agg(expr(sorted_entries_sql))
        .selectExpr(*PERSON_KEY, "season", _SEATED_SHIFTS_SQL, "items AS itinerary")
    )


def _entries(valid_signups: DataFrame, catalog: DataFrame) -> DataFrame:
    entry = struct(
        "src_ord",
        format_date("shift_date").alias("shift_date"),
        "start_time",
        "end_time",
        "location",
        "task",
        "seated",
    )
    return format_shift_times(seating.queue_signups(valid_signups, catalog)).withColumn(
        "entry", entry
    )


def _spans(claimed_signups: DataFrame) -> DataFrame:
    return to_time_spans(claimed_signups).select(
        "src_ord", *PERSON_KEY, "span_start", "span_end"
    )
