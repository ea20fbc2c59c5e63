"""Signup change feed jobs. Tables are written under ``output``, or a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.changes import feed
from musterbook.changes.stores import RosterStore, SignupStore
from musterbook.scratch import new_scratch_path
from musterbook.sources.datasets import store
from musterbook.sources.tables import Tables
from musterbook.streaming.replay import DEFAULT_NUM_DELIVERIES, Backlog


def merge_signup_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_batches: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Merge the full change feed into the stored export in batches and return the result."""
    tables = Tables(spark, data_dir)
    signup_store = SignupStore(spark, output or new_scratch_path(spark, "signups"))
    signup_store.seed(tables.export)
    for changes in Backlog(tables.changes, "change_id").split(num_batches):
        signup_store.merge(changes)
    return signup_store.read()


def signup_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a history table of signup versions and their validity intervals."""
    tables = Tables(spark, data_dir)
    history = feed.signup_history(tables.export, tables.changes)
    return store(history, output or new_scratch_path(spark, "history"))


def refresh_changed_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reassign slots for the shifts affected by the change feed and return the stored roster."""
    tables = Tables(spark, data_dir)
    roster_store = RosterStore(
        output or new_scratch_path(spark, "roster"), tables.catalog, tables.rules
    )
    roster_store.seed(tables.export)
    roster_store.refresh(tables.export, tables.changes)
    return roster_store.read()


def roster_displacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volunteers to notify because they gain or lose a slot through the change feed."""
    tables = Tables(spark, data_dir)
    return feed.roster_displacements(
        tables.export, tables.changes, tables.catalog, tables.rules
    )
