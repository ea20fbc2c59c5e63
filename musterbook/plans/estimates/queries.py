"""Approximate aggregations using sketches."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.analytics import estimates
from musterbook.scratch import new_scratch_path
from musterbook.sources.datasets import store
from musterbook.sources.tables import Tables


def approx_headcount(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct volunteers per season and venue from stored sketches."""
    summaries = estimates.build_headcount_summaries(Tables(spark, data_dir).located)
    stored_summaries = store(summaries, output or new_scratch_path(spark, "headcounts"))
    return estimates.estimate_headcount_from_summaries(stored_summaries)


def approx_rolling_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct volunteers over trailing 7-day and 28-day windows for each day."""
    return estimates.estimate_rolling_volunteers(Tables(spark, data_dir).claimed)


def approx_workload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of hours per volunteer for each season."""
    return estimates.estimate_workload_quantiles(Tables(spark, data_dir).claimed)


def approx_heavy_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter emails, such as agency and desk accounts, with many signups."""
    return estimates.find_frequent_emails(Tables(spark, data_dir).claimed)


def approx_venue_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in volunteers between venues."""
    return estimates.estimate_venue_overlap(Tables(spark, data_dir).located)
