"""Queries for shift coverage, waitlists and alternative slot assignment strategies."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.analytics import balancing, offers, seating_rules, staffing, waitlist
from musterbook.operators import cleaning, seating
from musterbook.sources.tables import Tables


def shift_fill_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare slot and signup counts for each shift."""
    return seating.shift_fill_status(*_load_signups_and_catalog(spark, data_dir))


def staffing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required and assigned headcount per venue in 15-minute intervals."""
    return staffing.staffing_timeline(*_load_signups_and_catalog(spark, data_dir))


def unstaffed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a position needs staff but has nobody assigned."""
    return staffing.unstaffed_gaps(*_load_signups_and_catalog(spark, data_dir))


def most_understaffed_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most understaffed shifts per venue and day, to prioritize recruiting."""
    return staffing.most_understaffed_shifts(
        *_load_signups_and_catalog(spark, data_dir)
    )


def coverage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage for every combination of season, venue and role."""
    return staffing.coverage_cube(*_load_signups_and_catalog(spark, data_dir))


def fill_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's fill progress over the two months before its shifts."""
    return staffing.fill_curve(*_load_signups_and_catalog(spark, data_dir))


def attendance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count no-shows and late arrivals among assigned volunteers, per day and venue."""
    return staffing.attendance_report(*_load_signups_and_catalog(spark, data_dir))


def meal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breakfasts, lunches and dinners needed per venue and day."""
    return staffing.meal_counts(*_load_signups_and_catalog(spark, data_dir))


def first_come_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-come, first-served slot assignments with the current assignments."""
    return seating_rules.first_come_assignment(
        *_load_signups_and_catalog(spark, data_dir)
    )


def party_size_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate slot allocation with each signup counted at its full party size."""
    return seating_rules.party_size_assignment(
        *_load_signups_and_catalog(spark, data_dir)
    )


def nearest_open_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest open shift for each waitlisted volunteer."""
    return offers.nearest_open_shift(*_load_signups_and_catalog(spark, data_dir))


def stay_on_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volunteers who could stay on to cover each understaffed shift."""
    return offers.stay_on_candidates(*_load_signups_and_catalog(spark, data_dir))


def waitlist_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily assign open slots to waitlisted volunteers, one volunteer at a time."""
    return waitlist.reallocate_waitlist(*_load_signups_and_catalog(spark, data_dir))


def max_waitlist_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximize waitlist placements using shifts for the same job at most one day away."""
    return waitlist.maximize_waitlist_placement(
        *_load_signups_and_catalog(spark, data_dir)
    )


def balanced_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a conflict-free roster that balances hours and keeps partners together."""
    tables = Tables(spark, data_dir)
    signups = cleaning.prepare_signups(
        cleaning.add_normalized_email(tables.export), tables.rules
    )
    return balancing.build_balanced_roster(signups, tables.catalog)


def _load_signups_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.signups, tables.catalog
