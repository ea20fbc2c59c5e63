"""Queries for volunteer schedules, aggregates and network analysis."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.analytics import crews, network, schedules, volunteers
from musterbook.operators import people
from musterbook.sources.tables import Tables


def headcount_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headcounts based on distinct people, emails and names."""
    return volunteers.headcount_by_identity(Tables(spark, data_dir).claimed)


def hours_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each person's credited hours with their rostered hours."""
    tables = Tables(spark, data_dir)
    return volunteers.hours_reconciliation(tables.signups, tables.catalog)


def top_volunteers_per_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volunteers ranked in the top ten by hours per venue and season, for recognition."""
    return volunteers.top_volunteers_per_venue(Tables(spark, data_dir).located)


def shirt_order_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shirts needed per season, venue and size."""
    return volunteers.shirt_order_by_venue(Tables(spark, data_dir).signups)


def season_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention of each annual cohort over subsequent years."""
    return volunteers.season_retention(Tables(spark, data_dir).addressed)


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signup lead time percentiles per role."""
    return volunteers.lead_time_percentiles(Tables(spark, data_dir).claimed)


def service_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours a coordinator can certify for each person's school or employer."""
    tables = Tables(spark, data_dir)
    return schedules.service_records(tables.signups, tables.catalog)


def itinerary_pages(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Paginate itineraries so each page fits in one email, even for high-volume desk accounts."""
    tables = Tables(spark, data_dir)
    return schedules.itinerary_pages(tables.signups, tables.catalog, page_size)


def comment_pages(spark: SparkSession, data_dir: str, page_size: int = 20) -> DataFrame:
    """Paginate each person's comments to keep long lists readable."""
    return people.comment_pages(Tables(spark, data_dir).claimed, page_size)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping signups for the same volunteer."""
    return schedules.double_bookings(Tables(spark, data_dir).claimed)


def duty_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's continuous on-duty intervals, for planning meals and breaks."""
    return schedules.duty_stretches(Tables(spark, data_dir).claimed)


def conflict_free_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the largest set of non-overlapping signups for each volunteer."""
    return schedules.build_conflict_free_schedule(Tables(spark, data_dir).claimed)


def resolve_volunteer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records for the same volunteer across different emails or display names."""
    return network.resolve_identities(Tables(spark, data_dir).addressed)


def recruiter_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each volunteer's recruiter chain."""
    return network.resolve_recruiter_chains(Tables(spark, data_dir).addressed)


def recruiter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each volunteer's recruiting influence using PageRank."""
    return network.compute_recruiter_pagerank(Tables(spark, data_dir).addressed)


def frequent_crewmates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely work partners: pairs who signed up for the same shift at least three times."""
    return crews.frequent_crewmates(Tables(spark, data_dir).signups)


def crew_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volunteer communities from shared shifts and suggest a lead for each."""
    return crews.detect_crew_communities(Tables(spark, data_dir).signups)
