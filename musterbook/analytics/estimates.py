"""Approximate aggregates using mergeable sketches, which shuffle only a few kilobytes per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    xxhash64,
)

from musterbook.operators.ordering import add_row_numbers
from musterbook.schemas import PERSON_KEY
from musterbook.scratch import checkpoint

# 2**14 registers or entries give a standard error below one percent.
HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 10_000
_MERGE_BUCKETS = 256


def build_headcount_summaries(signups_with_location: DataFrame) -> DataFrame:
    """Return an exact signup count and an HLL sketch of volunteers per season and venue."""
    return (
        signups_with_location.dropna(subset=["season", "location_key"])
        .groupBy("season", "location_key")
        .agg(count("*").alias("signups"), _build_person_sketch())
    )


def estimate_headcount_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate distinct volunteers over a season and venue cube without rescanning signups."""
    return (
        summaries.cube("season", "location_key")
        .agg(
            F.sum("signups").alias("signups"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("volunteers"),
        )
        .selectExpr(
            "coalesce(lpad(season, 4, '0'), 'ALL') AS season",
            "coalesce(location_key, 'ALL') AS location_key",
            "signups",
            "volunteers",
        )
    )


def estimate_rolling_volunteers(
    claimed_signups: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate distinct volunteers over trailing calendar-day windows for each shift date."""
    daily_sketches = (
        claimed_signups.groupBy("shift_date")
        .agg(count("*").alias("signups"), _build_person_sketch())
        .filter("shift_date IS NOT NULL")
    )
    estimates_sql = (
        f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, sketch, NULL))) AS volunteers_{days}d"
        for days in window_days
    )
    return (
        daily_sketches.withColumn(
            "age", expr(f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .groupBy(expr("date_add(shift_date, age) AS shift_date"))
        .agg(
            expr("sum(IF(age = 0, signups, NULL)) AS signups"),
            *map(expr, estimates_sql),
        )
        .filter("signups IS NOT NULL")
    )


def estimate_workload_quantiles(
    claimed_signups: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of total hours per person for each season."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        claimed_signups.filter("season IS NOT NULL")
        .groupBy("season", *PERSON_KEY)
        .agg(expr("coalesce(sum(hours), 0) AS total"))
        .groupBy("season")
        .agg(
            count("*").alias("people"),
            percentile_approx("total", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            "season", "people", posexplode("quantiles").alias("index", "hours_worked")
        )
        .withColumn("percentile", get(lit(list(percentiles)), "index"))
        .select("season", "percentile", "people", "hours_worked")
    )


def find_frequent_emails(
    claimed_signups: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return every email with a signup share of at least ``min_support``, and none below half that.

    A frequent-items sketch with ``k`` counters has a maximum error of ``3.5 / k`` of the total,
    here ``min_support / 8``. Sketches are merged in two stages so that no single task receives one
    from every partition.
    """
    num_counters = int(28 / min_support)
    threshold = 0.75 * min_support
    return (
        claimed_signups.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(email, {num_counters}) AS sketch"),
            count("*").alias("signups"),
        )
        # Combining zero sketches fails, so group by a constant to get no groups on empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("signups").alias("total_signups"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {int(2 / min_support)}))",
            "total_signups",
        )
        .filter(f"count >= total_signups * {threshold}D")
        .selectExpr("item AS email", "count AS signups", "total_signups")
    )


def estimate_venue_overlap(signups_with_location: DataFrame) -> DataFrame:
    """Estimate the volunteer union and intersection sizes for each pair of venues.

    The self-join uses one sketch per venue, and the number of venue rules bounds the venue count.
    """
    venue_sketches = checkpoint(
        signups_with_location.filter("location IS NOT NULL")
        .groupBy("location")
        .agg(theta_sketch_agg(xxhash64(*PERSON_KEY), HLL_LG_CONFIG_K).alias("pool"))
    )
    venues = add_row_numbers(venue_sketches, ["location"])
    left = venues.selectExpr("position", "location AS location_a", "pool AS pool_a")
    right = venues.filter("position > 1").selectExpr(
        "explode(sequence(1L, position - 1)) AS position",
        "location AS location_b",
        "pool AS pool_b",
    )
    return (
        left.join(right, "position")
        .selectExpr(
            "location_a",
            "location_b",
            f"theta_sketch_estimate(theta_union(pool_a, pool_b, {HLL_LG_CONFIG_K})) AS either_venue",
            "theta_sketch_estimate(theta_intersection(pool_a, pool_b)) AS both_venues",
        )
        .withColumn("both_venues", least("both_venues", "either_venue"))
    )


def _build_person_sketch() -> Column:
    return hll_sketch_agg(xxhash64(*PERSON_KEY), HLL_LG_CONFIG_K).alias("sketch")
