"""Who the volunteers are: head counts, hours, awards, shirts, retention and lead times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
)

from musterbook.functions import times
from musterbook.functions.text import fold, extract_role, trim
from musterbook.operators import seating
from musterbook.operators.cleaning import filter_valid_shift_keys, shift_duration
from musterbook.operators.coverage import ALL_DAYS
from musterbook.operators.ordering import top_per_group
from musterbook.operators.rows import sum_by
from musterbook.operators.skew import repartition_by_row_count, skew_join
from musterbook.schemas import PERSON_KEY
from musterbook.scratch import checkpoint

SHIRT_SIZES = ("xs", "s", "m", "l", "xl", "2xl", "3xl")


def headcount_by_identity(claimed: DataFrame) -> DataFrame:
    """Volunteers counted as persons, as emails and as display names, per day and overall.

    Each meaning is counted by itself. Several distinct counts in one aggregation would hold every
    visit once for each of them.
    """
    visits = checkpoint(
        claimed.groupBy("shift_date", *PERSON_KEY).agg(count("*").alias("signups"))
    )
    rows = 2 * visits.count()

    def by_day(dated: DataFrame, *columns: str) -> DataFrame:
        day = explode(array(times.format_date("shift_date"), lit(ALL_DAYS)))
        return dated.select(day.alias("day"), *columns).filter("day IS NOT NULL")

    def heads(name: str, *identity: str) -> DataFrame:
        dated = (
            visits
            if identity == PERSON_KEY
            else visits.select("shift_date", *identity).distinct()
        )
        present = by_day(
            repartition_by_row_count(dated, identity, rows), *identity
        ).distinct()
        return present.selectExpr("day", f"1 AS {name}")

    return sum_by(
        ["day"],
        claimed.sparkSession.range(1).select(lit(ALL_DAYS).alias("day")),
        by_day(visits, "signups"),
        heads("persons", *PERSON_KEY),
        heads("emails", "email"),
        heads("display_names", "who"),
    )


def hours_reconciliation(
    signups: DataFrame, catalog: DataFrame, tolerance_hours: float = 0.025
) -> DataFrame:
    """Each person's reported hours beside those that the roster shows for them."""
    return (
        shift_duration(seating.queue_signups(signups, catalog))
        .groupBy(*PERSON_KEY)
        .agg(
            expr("coalesce(sum(hours), 0) AS reported_hours"),
            expr("coalesce(sum(IF(seated, NULL, hours)), 0) AS unseated_hours"),
            expr("coalesce(sum(IF(seated, duration_hours, NULL)), 0) AS roster_hours"),
            expr(
                f"count_if(abs(hours - duration_hours) > {tolerance_hours}D) AS mismatches"
            ),
        )
    )


def top_volunteers_per_venue(located: DataFrame, places: int = 10) -> DataFrame:
    """The people with the most hours per season and venue. Ties share a place, and all stay.

    Places are worked out on the distinct totals, so that a huge tie is never one task's work.
    """
    group = ("season", "location")
    totals = checkpoint(
        located.dropna(subset=list(group))
        .groupBy(*group, *PERSON_KEY)
        .agg(expr("round(sum(hours), 6) AS hours_worked"))
        .filter("hours_worked > 0")
    )
    ahead = """sum(count) OVER (PARTITION BY season, location ORDER BY hours_worked DESC) - count"""
    levels = totals.groupBy(*group, "hours_worked").count()
    podium = (
        top_per_group(levels, group, [desc("hours_worked")], places, "_level")
        .selectExpr(*group, "hours_worked", f"{ahead} + 1 AS place")
        .filter(f"place <= {places}")
    )
    return skew_join(totals, podium, [*group, "hours_worked"]).selectExpr(
        *group, *PERSON_KEY, "hours_worked", "CAST(place AS int) AS place"
    )


def shirt_order_by_venue(signups: DataFrame) -> DataFrame:
    """One shirt per person and season, in their latest size, at the venue of their first shift."""
    shirts = (
        filter_valid_shift_keys(signups)
        .groupBy(*PERSON_KEY, "season")
        .agg(
            expr(
                "min_by(location, struct(shift_date, start_min, src_ord)) AS location"
            ),
            expr("max_by(shirt_size, IF(shirt_size IS NULL, NULL, src_ord)) AS size"),
        )
        .withColumn("size", fold(trim("size")))
    )
    return shirts.groupBy("season", "location").agg(
        *(expr(f"count_if(size = '{size}') AS size_{size}") for size in SHIRT_SIZES),
        count_if(~col("size").isin(*SHIRT_SIZES)).alias("size_other"),
        expr("count_if(size IS NULL) AS size_unknown"),
        count("*").alias("shirts"),
    )


def season_retention(addressed: DataFrame) -> DataFrame:
    """How many addresses of each year's intake are active in each later season."""
    activity = (
        addressed.dropna(subset=["address", "season"])
        .groupBy("address")
        .agg(collect_set("season").alias("seasons"))
        .selectExpr(
            "seasons", "array_min(seasons) AS cohort", "explode(seasons) AS season"
        )
    )
    skipped_last_year = "season > cohort AND NOT array_contains(seasons, season - 1)"
    return (
        activity.groupBy("cohort", "season")
        .agg(count("*").alias("active"), expr(f"count_if({skipped_last_year}) AS back"))
        # Nobody is missing from a cohort in its first season, so that is its largest.
        .withColumn("cohort_size", expr("max(active) OVER (PARTITION BY cohort)"))
        .selectExpr(
            "cohort",
            "season",
            "active",
            "cohort_size",
            "active / cohort_size AS retention",
            "back AS back_after_break",
        )
    )


def lead_time_percentiles(
    claimed: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """How many days ahead people sign up for each role: the mean and exact percentiles.

    The percentiles are read off a histogram by whole days, whose size the calendar bounds.
    """
    histogram = (
        claimed.groupBy(
            extract_role("task").alias("role"),
            times.days_until("signed_at", "shift_date").alias("days"),
        )
        .count()
        .dropna()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY role ORDER BY days) AS so_far",
            "sum(count) OVER (PARTITION BY role) AS total",
        )
    )
    return histogram.groupBy("role").agg(
        F.sum("count").alias("signups"),
        expr("sum(days * count) / sum(count) AS mean_days"),
        *(
            expr(
                f"min(IF(so_far * 100 >= total * {percent}, days, NULL)) AS p{percent}_days"
            )
            for percent in percentiles
        ),
    )
