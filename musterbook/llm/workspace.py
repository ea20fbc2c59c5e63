"""Staging of intermediate tables and executor code in the cluster's shared storage."""

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from musterbook.scratch import new_scratch_path
from musterbook.session import lent_settings
from musterbook.sources import files

_STAGING_SETTINGS = {
    # Delete shuffle files as soon as a write finishes, rather than at the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Executors and Python workers each hold a few off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# A row may hold megabytes. Readers load a row group at a time, so its size is checked every row.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.compression.codec.zstd.level": "1",
}

_SHIP_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


class Workspace:
    """Stages an operator's intermediate tables, and deletes them when the ``with`` block exits.

    Only directories created by this instance are deleted. Use the module-level :func:`stage` for
    tables that the operator's result still depends on.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.discard(*self._folders)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to shared storage. The result is readable until it is discarded."""
        path = new_scratch_path(self._spark, "work")
        staged_df = _write_and_read_back(df, path)
        self._folders[staged_df] = path
        return staged_df

    def discard(self, *staged_dfs: DataFrame) -> None:
        """Delete the files of staged tables that are no longer needed."""
        for df in staged_dfs:
            files.remove_own_folder(self._spark, self._folders.pop(df))


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it survives executor loss."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "stage"))


def wide_row_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer whose files can be read with little memory even if rows are large."""
    return df.write.options(**_WIDE_ROW_OPTIONS)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, whether or not it is installed there."""
    package = __package__.partition(".")[0]
    with _SHIP_LOCK:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(resources.files(package), package):
                archive.writestr(name, source)
        zip_path = f"{new_scratch_path(spark, package)}.zip"
        files.create_bytes_atomically(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _iter_source_files(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with lent_settings(df.sparkSession, _STAGING_SETTINGS):
        wide_row_writer(df).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
