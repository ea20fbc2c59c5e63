"""Hot key detection and salted joins for skewed data.

A single parade or desk account can make up a third of an export. Adaptive query execution (AQE)
cannot split a window partition, nor a join whose other side comes directly from an aggregation, so
operators detect hot keys themselves from a bounded sample. The sample only affects partitioning.
It never changes which rows are in a result.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, pmod

from musterbook.session import shuffle_partitions

BUCKET_ROWS_SETTING = "spark.musterbook.minPieceRows"
DEFAULT_BUCKET_ROWS = 16_384
TASK_ROWS_SETTING = "spark.musterbook.taskRows"
DEFAULT_TASK_ROWS = 250_000
MAX_BUCKETS = 16_384
_BUCKETS_PER_PARTITION = 4
_SAMPLES_PER_BUCKET = 16


def get_min_bucket_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting into buckets."""
    return max(1, int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the number of partitions needed for ``num_rows`` at the configured rows per task."""
    rows_per_task = max(
        1, int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(1, -(-num_rows // rows_per_task))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition by ``keys`` for a step that holds a total of ``num_rows`` rows in memory.

    AQE sizes partitions by compressed bytes and never adds any, so it chooses the partition count
    only when the available cores can run all the required tasks in one wave.
    """
    spark = df.sparkSession
    num_partitions = estimate_num_partitions(spark, num_rows)
    if num_partitions <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


@dataclass(frozen=True)
class Sample:
    """A uniform sample of at most ``limit`` rows; ``per_piece`` rows represent one task's bucket.

    Each row has a ``value`` and a ``stands_for`` weight, the estimated input rows it represents.
    """

    rows: DataFrame
    per_piece: int
    limit: int

    @property
    def hot_above(self) -> int:
        """The sampled row count above which a key is hot and should be split."""
        return 2 * self.per_piece

    @classmethod
    def of(
        cls, df: DataFrame, value: Column, row_id: Sequence[str], num_tasks: int = 1
    ) -> "Sample":
        """Sample ``value`` in one pass, without counting the input first.

        Rows are hashed by ``row_id`` into ``limit`` bins, and each bin keeps its lowest-hash row.
        The initial filter depends only on ``row_id``, so it is pushed down below any parsing.
        The sample is sized for ``num_tasks`` or the shuffle partition count, whichever is larger.
        """
        spark = df.sparkSession
        bucket_rows = get_min_bucket_rows(spark)
        samples_per_bucket = min(_SAMPLES_PER_BUCKET, bucket_rows)
        stride = bucket_rows // samples_per_bucket
        num_tasks = max(num_tasks, shuffle_partitions(spark))
        limit = samples_per_bucket * min(
            MAX_BUCKETS, _BUCKETS_PER_PARTITION * num_tasks
        )
        row_hash = _hash_sql(row_id)
        sampled_df = (
            df.filter(f"pmod({row_hash}, {stride}) = 0")
            .groupBy(expr(f"pmod({row_hash} div {stride}, {limit})"))
            .agg(
                min_by(value, expr(row_hash)).alias("value"),
                expr(f"count(*) * {stride} AS stands_for"),
            )
        )
        return cls(sampled_df, samples_per_bucket, limit)


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table. ``lanes`` maps each key's hash to its number of salt buckets."""

    keys: Sequence[str]
    row_id: Sequence[str]
    lanes: dict[int, int]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_id: Sequence[str] | None = None
    ) -> "HotKeys":
        """Detect hot ``keys``. ``row_id`` identifies a row and defaults to all columns."""
        row_id = row_id or df.columns
        sample = Sample.of(df, expr(_hash_sql(keys)), row_id)
        key_counts = Counter(row.value for row in sample.rows.collect())
        salt_counts = {
            key: n // sample.per_piece
            for key, n in key_counts.items()
            if n > sample.hot_above
        }
        return cls(keys, row_id, salt_counts)

    def join(
        self, skewed: DataFrame, other: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Equi-join, salting hot keys in ``skewed`` and replicating only those in ``other``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a salted join would repeat unmatched rows in a {how} join"
            )
        if not self.lanes:
            return skewed.join(other, list(self.keys), how)
        salt_count_sql = self._lanes_of_row()
        salted = skewed.withColumn(
            "_lane", pmod(F.hash(*self.row_id), expr(salt_count_sql))
        )
        replicated = other.withColumn(
            "_lane", expr(f"explode(sequence(0, {salt_count_sql} - 1))")
        )
        return salted.join(replicated, [*self.keys, "_lane"], how).drop("_lane")

    def _lanes_of_row(self) -> str:
        # Round salt counts up to powers of two so thousands of hot keys need few set lookups.
        hashes_by_salt_count = defaultdict(list)
        for key_hash, salt_count in self.lanes.items():
            hashes_by_salt_count[1 << (salt_count - 1).bit_length()].append(
                f"{key_hash}L"
            )
        cases = (
            f"WHEN {_hash_sql(self.keys)} IN ({', '.join(hashes)}) THEN {rounded_count}"
            for rounded_count, hashes in sorted(hashes_by_salt_count.items())
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"


def skew_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, salting the hot keys of ``skewed`` to keep partitions balanced.

    Sampling reads ``skewed`` an extra time, so it should be a scan or a checkpoint.
    """
    return HotKeys.of(skewed, keys, row_id).join(skewed, other, how)


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns)})"
