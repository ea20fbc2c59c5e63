"""Data quality audits of the export and the catalog that go beyond validation."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.analytics import audits, spelling
from musterbook.operators.catalog import prepare_catalog, sheet_to_catalog
from musterbook.operators.cleaning import filter_claimed
from musterbook.sources.tables import Tables


def verify_catalog_against_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts whose capacity differs between the signup site and the catalog."""
    tables = Tables(spark, data_dir)
    return audits.find_catalog_mismatches(tables.export, tables.catalog, tables.rules)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how refreshing the catalog from the live sheet would change capacity and seating."""
    tables = Tables(spark, data_dir)
    live_catalog = prepare_catalog(sheet_to_catalog(tables.sheet))
    return audits.catalog_drift(tables.signups, tables.catalog, live_catalog)


def repeated_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with duplicate signups for a shift, and the slots those duplicates waste."""
    tables = Tables(spark, data_dir)
    return audits.repeated_signups(tables.signups, tables.catalog)


def shared_email_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses that cause the contact list to omit or duplicate volunteers."""
    return audits.shared_email_audit(Tables(spark, data_dir).addressed)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of claimed rows to detect changes in the site's export format."""
    return audits.profile_columns(filter_claimed(Tables(spark, data_dir).export))


def late_signup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving signups that reached the export more than a day behind newer ones."""
    return audits.find_late_signups(Tables(spark, data_dir).claimed)


def task_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely catalog task for signups that match no shift."""
    tables = Tables(spark, data_dir)
    return spelling.suggest_task_corrections(tables.signups, tables.catalog)


def similar_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate display names that the total headcount treats as different people."""
    return spelling.find_similar_display_names(Tables(spark, data_dir).export)
