"""Streaming jobs, each backfilled from the stored tables.

The input table is replayed in several batches, and the job is stopped and resumed between them.
Each function returns the final contents of the job's output tables.
"""

from pyspark.sql import DataFrame, SparkSession

from musterbook.scratch import new_scratch_path
from musterbook.sources.tables import Tables
from musterbook.streaming import intake, people, staffing
from musterbook.streaming.replay import Backlog, replay


def stream_signup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming signups to a clean table or a quarantine table."""
    tables = Tables(spark, data_dir)
    job = intake.SignupIngest(spark, new_scratch_path(spark, "ingest"), tables.rules)
    return replay(job, Backlog(tables.export))


def stream_signup_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups per venue over a 24-hour window that slides every six hours."""
    tables = Tables(spark, data_dir)
    job = intake.SignupRate(spark, new_scratch_path(spark, "rate"), tables.rules)
    return replay(job, Backlog(tables.export))


def stream_signup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize signups so that each site visit gets a single confirmation email."""
    job = intake.SignupSessions(spark, new_scratch_path(spark, "sessions"))
    return replay(job, Backlog(Tables(spark, data_dir).export))


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signups that were cancelled within two days of creation."""
    tables = Tables(spark, data_dir)
    job = intake.QuickCancellations(spark, new_scratch_path(spark, "cancellations"))
    return replay(job, Backlog(tables.export), Backlog(tables.changes, "change_id"))


def stream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live counts of filled slots and waitlisted signups."""
    tables = Tables(spark, data_dir)
    job = staffing.CoverageBoard(
        new_scratch_path(spark, "board"), tables.catalog, tables.rules
    )
    return replay(job, Backlog(tables.export))


def stream_seat_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live roster that converges to the batch result."""
    tables = Tables(spark, data_dir)
    job = staffing.LiveRoster(
        new_scratch_path(spark, "roster"), tables.catalog, tables.rules
    )
    return replay(job, Backlog(tables.export))


def stream_full_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a shift reaches capacity, identifying the signup that filled it."""
    tables = Tables(spark, data_dir)
    job = staffing.FullShiftAlerts(
        new_scratch_path(spark, "alerts"), tables.catalog, tables.rules
    )
    return replay(job, Backlog(tables.export))


def stream_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mailing list as signups arrive."""
    job = people.ContactList(spark, new_scratch_path(spark, "contacts"))
    return replay(job, Backlog(Tables(spark, data_dir).export))


def stream_shirt_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the shirt order counts as signups arrive."""
    job = people.ShirtCounts(spark, new_scratch_path(spark, "shirts"))
    return replay(job, Backlog(Tables(spark, data_dir).export))


def stream_workload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each volunteer's hours from the change feed."""
    tables = Tables(spark, data_dir)
    job = people.Workload(new_scratch_path(spark, "workload"), tables.export)
    return replay(job, Backlog(tables.changes, "change_id"))
