"""Single-writer Parquet tables, written incrementally in numbered batches.

Each batch has its own directory and is committed once Spark writes its ``_SUCCESS`` marker.
Rewriting a committed batch is a no-op, so a restarted job can safely replay its last batch.
"""

import math
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from musterbook.operators.lookup import KeyFilter
from musterbook.operators.ordering import top_per_group
from musterbook.sources import files
from musterbook.sources.datasets import read_dataset, write_dataset

DELETED_COLUMN = "_deleted"
COMPACT_EVERY = 32


class AppendTable:
    """An append-only table with idempotent batch writes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: int | None = None, after: int = -1) -> list[int]:
        """Return committed batch IDs in order. ``after`` and ``before`` are exclusive bounds."""
        return [n for n in self._listed(before) if n > after and self.has(n)]

    def last_batch(self, before: int | None = None) -> list[int]:
        """Return a list with the latest committed batch ID, if any, without checking older ones."""
        return list(islice(filter(self.has, reversed(self._listed(before))), 1))

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.last_batch(), default=0) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self._spark, f"{self._folder(batch_id)}/_SUCCESS")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the given batch, unless it is already committed."""
        if not self.has(batch_id):
            cast_exprs = (
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in self.schema
            )
            write_dataset(rows.selectExpr(*cast_exprs), self._folder(batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_dirs = [
            self._folder(n)
            for n in (self.batches() if batch_ids is None else batch_ids)
        ]
        if batch_dirs:
            return read_dataset(self._spark, batch_dirs, self.schema)
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.schema
        )
        return self._spark.range(1).selectExpr(*null_exprs).filter("false")

    def _listed(self, before: int | None) -> list[int]:
        names = files.list_names(self._spark, self._path)
        batch_ids = [
            int(name.removeprefix("batch-"))
            for name in names
            if name.startswith("batch-")
        ]
        return [n for n in batch_ids if n < (before or math.inf)]

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch-{batch_id:010d}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    Each batch writes only changed rows, which readers merge with the latest snapshot. Compaction
    writes a new snapshot every ``compact_every`` batches. Older directories are then no longer
    read, and their cleanup is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._key = list(key)
        self._compact_every = compact_every
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self.schema = self._snapshots.schema
        metadata_fields = [
            StructField(DELETED_COLUMN, BooleanType()),
            StructField("_batch", LongType()),
        ]
        self._changes = AppendTable(
            spark, f"{path}/changes", StructType([*self.schema, *metadata_fields])
        )

    @property
    def seeded(self) -> bool:
        """Whether :meth:`seed` has run."""
        return self._snapshots.has(0)

    def seed(self, rows: DataFrame) -> None:
        """Write the initial snapshot as batch 0, unless it is already committed."""
        self._snapshot(rows, 0)

    def next_batch(self) -> int:
        """Return the ID following the last applied batch."""
        return self._changes.next_batch()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch (IDs start at 1). Rows with ``_deleted`` set to true delete their key."""
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in rows.columns else lit(False)
        )
        self._changes.append(
            rows.withColumns({DELETED_COLUMN: is_deleted, "_batch": lit(batch_id)}),
            batch_id,
        )
        if batch_id % self._compact_every == 0:
            self._snapshot(self.read(before=batch_id + 1), batch_id)

    def read(
        self, before: int | None = None, matching: KeyFilter | None = None
    ) -> DataFrame:
        """Read the current state, or the state ``before`` a given batch.

        ``matching`` filters on a subset of the key columns.
        """
        snapshot_ids = self._snapshots.last_batch(before)
        change_batch_ids = self._changes.batches(
            before, after=max(snapshot_ids, default=0)
        )
        snapshot = self._snapshots.read(snapshot_ids)
        changes = self._changes.read(change_batch_ids)
        if matching:
            snapshot = matching.pick(snapshot, self._key)
            changes = matching.pick(changes, self._key)
        columns = self.schema.names
        if not change_batch_ids:
            return snapshot.select(*columns)
        latest_changes = changes
        if len(change_batch_ids) > 1:
            latest_changes = top_per_group(
                changes, self._key, [desc("_batch")], 1, "_recency"
            )
        unchanged = snapshot.join(changes, self._key, "left_anti").select(*columns)
        return unchanged.union(
            latest_changes.filter(f"NOT {DELETED_COLUMN}").select(*columns)
        )

    def _snapshot(self, rows: DataFrame, batch_id: int) -> None:
        # Sort by key so lookups can skip row groups using Parquet min/max statistics.
        self._snapshots.append(rows.sortWithinPartitions(*self._key), batch_id)
