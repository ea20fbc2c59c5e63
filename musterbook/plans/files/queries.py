"""Jobs that read CSV uploads or write outputs.

Each job writes under ``output``, by default a new directory in the cluster's shared scratch space,
and returns the data read back from there.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from musterbook.analytics import schedules
from musterbook.functions.times import parse_date
from musterbook.operators import reports
from musterbook.plans import EVENT, RUN_TIME
from musterbook.publishing import handouts, run
from musterbook.publishing.run import RunSettings
from musterbook.scratch import new_scratch_path
from musterbook.sources import csv_exports
from musterbook.sources.csv_exports import SHIFT_CATALOG, SIGNUP_EXPORT
from musterbook.sources.datasets import store, write_dataset
from musterbook.sources.tables import Tables

LENIENT_SETTINGS = RunSettings(EVENT, RUN_TIME, strict=False)


def publish_staffing_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = LENIENT_SETTINGS,
) -> DataFrame:
    """Validate, assign slots and publish; return each published dataset's size and run stamp."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "staffing")
    run.publish(tables.export, tables.shifts, tables.rules, output, settings)
    return run.open_report_store(spark, output).summary()


def csv_exports_to_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = LENIENT_SETTINGS,
) -> DataFrame:
    """Run the staffing pipeline from CSV uploads to CSV reports; return the coverage report."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "staffing")
    export_dir = _stage_uploads(tables.signup_files)
    catalog_dir = _stage_uploads(tables.catalog_files)
    csv_settings = replace(settings, file_format="csv")
    run.publish_from_csv(
        spark, export_dir, catalog_dir, tables.rules, output, csv_settings
    )
    return run.open_report_store(spark, output).read("coverage_report")


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = LENIENT_SETTINGS,
) -> DataFrame:
    """Overwrite the eight reports as CSV. Assumes the inputs were validated elsewhere."""
    tables = Tables(spark, data_dir)
    report_store = run.open_report_store(
        spark, output or new_scratch_path(spark, "staffing")
    )
    run.Reports(tables.export, tables.shifts, tables.rules, settings).publish_to(
        report_store
    )
    return report_store.summary()


def ingest_signup_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the current export uploads into one typed table and quarantine rejected files."""
    result = csv_exports.read_uploads(
        Tables(spark, data_dir).signup_files, SIGNUP_EXPORT
    )
    return _store_ingested(result, output)


def ingest_catalog_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the current catalog uploads into one typed table and quarantine rejected files."""
    result = csv_exports.read_uploads(
        Tables(spark, data_dir).catalog_files, SHIFT_CATALOG
    )
    parsed_df = result.rows.withColumn("shift_date", parse_date("shift_date"))
    return _store_ingested(replace(result, rows=parsed_df), output)


def scan_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploaded exports in a directory and read them as the staffing pipeline does."""
    staging_dir = _stage_uploads(Tables(spark, data_dir).signup_files)
    return csv_exports.read_folder(spark, staging_dir, SIGNUP_EXPORT).rows


def scan_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploaded catalogs in a directory and read them as the staffing pipeline does."""
    staging_dir = _stage_uploads(Tables(spark, data_dir).catalog_files)
    return csv_exports.read_folder(spark, staging_dir, SHIFT_CATALOG).rows


def refresh_shift_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the CSV catalog with a snapshot of the live sheet."""
    sheet = Tables(spark, data_dir).sheet
    return handouts.snapshot_catalog(
        sheet, output or new_scratch_path(spark, "catalog"), "sheet_row"
    )


def snapshot_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the stored catalog as CSV, for instance before a refresh replaces it."""
    shifts = Tables(spark, data_dir).shifts
    return handouts.snapshot_catalog(
        shifts, output or new_scratch_path(spark, "catalog"), "src_ord"
    )


def venue_checkin_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a printable CSV check-in sheet for each venue, without contact details."""
    tables = Tables(spark, data_dir)
    queue = reports.settle_queue(tables.signups, tables.catalog, details=False)
    sheets = reports.build_venue_sheets(reports.build_roster(queue, tables.catalog))
    return handouts.write_venue_sheets(
        sheets, output or new_scratch_path(spark, "sheets")
    )


def volunteer_itineraries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each volunteer's schedule per season as JSON, for their confirmation email."""
    tables = Tables(spark, data_dir)
    itineraries = schedules.build_volunteer_itineraries(tables.signups, tables.catalog)
    return handouts.write_itineraries(
        itineraries, output or new_scratch_path(spark, "itineraries")
    )


def _stage_uploads(uploads: DataFrame) -> str:
    staging_dir = new_scratch_path(uploads.sparkSession, "uploads")
    csv_exports.write_upload_files(uploads, staging_dir)
    return staging_dir


def _store_ingested(result: csv_exports.IngestResult, output: str | None) -> DataFrame:
    output = output or new_scratch_path(result.rows.sparkSession, "ingest")
    write_dataset(result.refused, f"{output}/quarantine")
    return store(result.rows, f"{output}/rows")
