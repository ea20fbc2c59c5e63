"""Read signup exports and shift catalogs whose columns vary between files.

Columns are mapped by header name. Unknown columns and extra fields are ignored, and short records
are padded with nulls. An entire file is rejected if it is missing a required header, has an
unclosed quote, or contains a record that exceeds the size limit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit
from pyspark.sql.types import DoubleType, IntegerType, StructType

from musterbook import schemas
from musterbook.functions.text import plain_decimal, whole_number
from musterbook.operators.lookup import KeyFilter
from musterbook.operators.ordering import (
    add_row_numbers,
    add_running_aggregates,
    sum_before,
)
from musterbook.operators.rows import with_columns_evaluated_once, union_by_name
from musterbook.operators.skew import HotKeys
from musterbook.scratch import stage_table
from musterbook.session import lent_settings, shuffle_partitions
from musterbook.sources import csv_records
from musterbook.sources.files import mounted_path, list_skipped_paths

# Exact field values that spreadsheets and data tools use to represent null.
NULL_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# A row holds several copies of a record during parsing, and Spark limits rows to 2 GB.
MAX_RECORD_BYTES = 256 * 1024 * 1024
# Spark's per-task file counter has three digits, so at most 1,000 names per folder sort correctly.
FILES_PER_FOLDER = 200

_FIRST_FOLDER_ID = 10**12
# The default open cost is 4 MB per file, which creates one task for every 32 small exports.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}
_REASON_NO_CONTENT = "no content"
_REASON_SKIPPED = "name begins with an underscore"
_NUMBER_PARSERS = {DoubleType(): plain_decimal, IntegerType(): whole_number}


@dataclass(frozen=True)
class CsvLayout:
    """The target schema, header mapping, optional columns and null markers of a CSV file type."""

    schema: StructType
    headers: Mapping[str, str]
    optional: frozenset[str]
    missing_marks: Sequence[str] = NULL_MARKERS


SIGNUP_EXPORT = CsvLayout(
    schemas.SIGNUPS, schemas.SIGNUP_HEADERS, schemas.OPTIONAL_SIGNUP_COLUMNS
)
SHIFT_CATALOG = CsvLayout(
    schemas.SHIFTS, schemas.CATALOG_HEADERS, schemas.OPTIONAL_CATALOG_COLUMNS
)
SHIFT_SHEET = replace(SHIFT_CATALOG, schema=schemas.SHIFT_SHEET, missing_marks=("",))
VENUE_RULES = CsvLayout(
    schemas.VENUE_RULES,
    {"keyword": "Keyword", "location": "Location"},
    frozenset(),
    ("",),
)


@dataclass(frozen=True)
class IngestResult:
    """The typed rows of the accepted files, and the rejected files with their ``reason``."""

    rows: DataFrame
    refused: DataFrame


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each file name."""
    latest = uploads.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
    return uploads.join(latest, "file_id", "left_semi")


def read_uploads(uploads: DataFrame, layout: CsvLayout) -> IngestResult:
    """Parse the latest upload of each file. ``file_id, record_no`` give the source order."""
    latest = get_latest_uploads(uploads)
    lines = latest.selectExpr(
        "file_id AS file", "0 AS block", "explode(split(content, chr(10))) AS line"
    )
    rows, files = _parse_lines(lines, layout, ["file AS file_id", "record_no"])
    rejected = _find_rejected_files(latest.withColumn("file", col("file_id")), files)
    return IngestResult(
        rows, rejected.select("file_id", "file_name", "reason", "content")
    )


def write_upload_files(uploads: DataFrame, folder: str) -> None:
    """Write each latest upload verbatim to its own file, with paths that sort by id.

    Files share subfolders because Spark commits and lists subfolders sequentially. On a mounted
    disk, tasks write the files directly because Hadoop may spawn two processes per file there.
    """
    ids = stage_table(get_latest_uploads(uploads).select("file_id").distinct())
    batches = add_row_numbers(ids, ["file_id"]).selectExpr(
        "*", f"{_FIRST_FOLDER_ID} + (position - 1) div {FILES_PER_FOLDER} AS batch"
    )
    num_partitions = shuffle_partitions(uploads.sparkSession)
    partitioned = uploads.join(batches, "file_id").repartitionById(
        num_partitions, expr(f"CAST(batch % {num_partitions} AS int)")
    )
    local_path = mounted_path(uploads.sparkSession, folder)
    if local_path is None:
        sorted_df = partitioned.sortWithinPartitions("batch", "file_id").select(
            "batch", "content"
        )
        sorted_df.write.partitionBy("batch").option("maxRecordsPerFile", 1).text(folder)
        return

    def write_partition(rows) -> None:
        for batch, position, content in rows:
            file = Path(local_path, f"batch={batch}", f"{position:019d}.csv")
            file.parent.mkdir(exist_ok=True)
            file.write_bytes((content or b"") + b"\n")

    Path(local_path).mkdir(parents=True)
    partitioned.selectExpr(
        "batch", "position", "CAST(content AS binary)"
    ).foreachPartition(write_partition)


def read_folder(spark: SparkSession, folder: str, layout: CsvLayout) -> IngestResult:
    """Parse one UTF-8 file, or all files under a folder, using input splits.

    The first column numbers the rows in path and record order. Spark cannot read files whose names
    start with ``_``, so they are rejected. Files whose names start with a dot are ignored.
    """
    text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    lines = text.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
    row_number_expr = f"records_before + record_no AS {layout.schema.names[0]}"
    with lent_settings(spark, _SMALL_FILE_SETTINGS):
        rows, files = _parse_lines(lines, layout, [row_number_expr])
    skipped = _paths_to_df(spark, list_skipped_paths(spark, folder)).withColumn(
        "reason", lit(_REASON_SKIPPED)
    )
    # Files without records produce no rows. Fetch the full path listing only if any exist.
    listed = files.select("file")
    if files.count() < len(text._jdf.inputFiles()):
        listed = _paths_to_df(
            spark, [uri.replace(":///", ":/", 1) for uri in text.inputFiles()]
        )
    return IngestResult(
        rows, union_by_name(_find_rejected_files(listed, files), skipped)
    )


def _parse_lines(
    lines: DataFrame, layout: CsvLayout, extra_exprs: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return typed rows with ``extra_exprs``, and validation results for files with records."""
    staged = csv_records.stage_lines(lines)
    numbered = csv_records.assign_record_numbers(staged)
    files = stage_table(_validate_files(staged, numbered, layout))
    file_cols = ["file", "places", "records_before"]
    data_lines = HotKeys.of(staged, ["file"], ["line_id"]).join(
        numbered.filter("record_no > 0"),
        files.filter("reason IS NULL").select(*file_cols),
    )
    return (
        _extract_typed_columns(
            csv_records.assemble_records(data_lines, *file_cols, "record_no"),
            extra_exprs,
            layout,
        ),
        files,
    )


def _validate_files(
    staged: DataFrame, numbered: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Return ``file, places, reason, records_before``. Runs before any lines are concatenated."""
    line_meta = stage_table(
        numbered.select("file", "line_id", "record_no", "bytes", "ends_record")
    )
    error_expr = f"""CASE WHEN NOT every(ended) THEN 'unclosed quote'
        WHEN max(bytes) > {MAX_RECORD_BYTES} THEN 'record too long' END"""
    file_stats = (
        line_meta.groupBy("file", "record_no")
        .agg(F.sum("bytes").alias("bytes"), bool_or("ends_record").alias("ended"))
        .groupBy("file")
        .agg(F.max("record_no").alias("records"), expr(error_expr).alias("fault"))
    )
    header_lines = line_meta.filter("record_no = 0").join(
        file_stats.filter("fault IS NULL"), "file"
    )
    headers = csv_records.assemble_records(
        KeyFilter(header_lines.select("line_id")).pick(staged), "file"
    )
    validated = _check_headers(
        file_stats.join(headers, "file", "left"), layout
    ).selectExpr("file", "places", "records", "coalesce(fault, reason) AS reason")
    offset_agg = {"records_before": sum_before("IF(reason IS NULL, records, 0)")}
    return add_running_aggregates(stage_table(validated), [], ["file"], offset_agg)


def _find_rejected_files(listed: DataFrame, validated: DataFrame) -> DataFrame:
    reason = f"IF(records IS NULL, '{_REASON_NO_CONTENT}', reason) AS reason"
    with_reason = listed.join(validated, "file", "left").selectExpr(
        *listed.columns, reason
    )
    return with_reason.filter("reason IS NOT NULL")


def _paths_to_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file": pa.array(paths, pa.string())}))


def _check_headers(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add ``places`` (each column's field index, or -1 if absent) and the rejection ``reason``."""
    expected = ", ".join(f"'{header}'" for header in layout.headers.values())
    required = ", ".join(
        f"'{header}'"
        for column, header in layout.headers.items()
        if column not in layout.optional
    )
    header = csv_records.strip_bom("record")
    parsed_headers = files.withColumn(
        "names", csv_records.split_fields(header)
    ).withColumn(
        "names", expr(f"transform(names, name -> {csv_records.unquote_sql('name')})")
    )
    missing = f"nullif(array_join(array_except(array({required}), names), ', '), '')"
    return with_columns_evaluated_once(
        parsed_headers,
        {
            "places": expr(
                f"transform(array({expected}), name -> CAST(array_position(names, name) - 1 AS int))"
            ),
            "reason": expr(f"'missing headers: ' || {missing}"),
        },
    )


def _extract_typed_columns(
    records: DataFrame, extra_exprs: Sequence[str], layout: CsvLayout
) -> DataFrame:
    """Extract each column's field from the record and convert it to its schema type."""
    columns = list(layout.headers)
    null_markers = ", ".join(f"'{marker}'" for marker in layout.missing_marks)
    field_exprs = (
        f"get(fields, places[{index}]) AS {name}" for index, name in enumerate(columns)
    )
    numeric_cols = {
        field.name: _NUMBER_PARSERS[field.dataType](field.name)
        for field in layout.schema
        if field.dataType in _NUMBER_PARSERS
    }
    return (
        with_columns_evaluated_once(
            records, {"fields": csv_records.split_fields("record")}
        )
        .selectExpr(*extra_exprs, *field_exprs)
        .withColumns({name: expr(csv_records.unquote_sql(name)) for name in columns})
        .withColumns(
            {
                name: expr(f"IF({name} IN ({null_markers}), NULL, {name})")
                for name in columns
            }
        )
        .withColumns(numeric_cols)
    )
