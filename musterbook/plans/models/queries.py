"""Prediction, segmentation and recommendation jobs.

Models and evaluation reports are written to a new ``output`` directory.
"""

from pyspark.sql import DataFrame, SparkSession

from musterbook.learning import (
    anomalies,
    comments,
    forecasts,
    roles,
    segments,
    venue_names,
)
from musterbook.scratch import new_scratch_path
from musterbook.sources.tables import Tables

# The first season to predict; earlier seasons are used for training.
SEASON = 2026


def predict_no_shows(
    spark: SparkSession, data_dir: str, output: str | None = None, season: int = SEASON
) -> DataFrame:
    """Predict the no-show risk of the season's signups."""
    output = output or new_scratch_path(spark, "no-shows")
    return forecasts.predict_no_shows(Tables(spark, data_dir).signups, season, output)


def expected_turnout(
    spark: SparkSession, data_dir: str, output: str | None = None, season: int = SEASON
) -> DataFrame:
    """Estimate turnout and the number of backup volunteers needed per shift in the season."""
    tables = Tables(spark, data_dir)
    no_show_risks = predict_no_shows(spark, data_dir, output, season)
    upcoming_signups = tables.signups.filter(f"season >= {season}")
    return forecasts.estimate_turnout(upcoming_signups, tables.catalog, no_show_risks)


def forecast_shift_fill(
    spark: SparkSession, data_dir: str, output: str | None = None, season: int = SEASON
) -> DataFrame:
    """Forecast which of the season's shifts will be hard to fill, before signups open."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "fill")
    return forecasts.forecast_shift_fill(tables.signups, tables.catalog, season, output)


def predict_returning_volunteers(
    spark: SparkSession, data_dir: str, output: str | None = None, season: int = SEASON
) -> DataFrame:
    """Predict which of the previous year's volunteers will return for the season."""
    output = output or new_scratch_path(spark, "returning")
    return forecasts.predict_returning_volunteers(
        Tables(spark, data_dir).addressed, season, output
    )


def recommend_roles(
    spark: SparkSession, data_dir: str, output: str | None = None, season: int = SEASON
) -> DataFrame:
    """Recommend three new roles to each past volunteer for the season."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "roles")
    return roles.recommend_roles(tables.addressed, tables.catalog, season, output)


def volunteer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each volunteer to one of five segments."""
    output = output or new_scratch_path(spark, "segments")
    return segments.segment_volunteers(Tables(spark, data_dir).claimed, output)


def suggest_unknown_venues(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a venue for each task that matches no rule, as a starting point for a new rule."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "venues")
    return venue_names.suggest_unknown_venues(tables.located, tables.shifts, output)


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify comments by topic so that they can be routed to the right people."""
    return comments.classify_comment_topics(Tables(spark, data_dir).claimed)


def suspicious_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and explanation for each signup, to prioritize manual review."""
    return anomalies.score_signup_anomalies(Tables(spark, data_dir).claimed)
