"""Write datasets as Parquet, CSV or JSON Lines, and read them back losslessly."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterbook.sources import files

FORMATS = ("parquet", "csv", "json")

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy/MM/dd",
}
_WRITE_OPTIONS = {
    # The CSV writer trims whitespace by default, so a single-space name would read back as null.
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
    # The default codec does not compress hexadecimal identifiers.
    "parquet": {"compression": "zstd"},
}
_READ_OPTIONS = {
    # An unquoted empty field is always null. Setting nullValue to a sentinel that never occurs in
    # text (it contains a Unicode noncharacter) preserves quoted empty fields as empty strings.
    "csv": {
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": "\ufdd0null",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}
_COMMON_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|_SUCCESS|_temporary|_run-.*|\.draft-.*|\..*\.crc|\w+=.*"
)


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``df`` to ``path``, overwriting any existing dataset.

    A path containing anything other than Spark output is rejected, so a typo cannot delete it.
    """
    existing = files.list_names(df.sparkSession, path)
    unexpected = [
        name for name in existing if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected[0]}"
        )
    options = {**_COMMON_WRITE_OPTIONS, **_WRITE_OPTIONS.get(file_format, {})}
    df.write.save(path, file_format, "overwrite", list(partition_by), **options)


def read_dataset(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a dataset written by :func:`write_dataset`, using an explicit schema."""
    return spark.read.load(
        path, file_format, schema, **_READ_OPTIONS.get(file_format, {})
    )


def store(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` and return a DataFrame that reads the written dataset."""
    write_dataset(df, path, file_format, partition_by)
    return read_dataset(df.sparkSession, path, df.schema, file_format).select(
        *df.columns
    )
