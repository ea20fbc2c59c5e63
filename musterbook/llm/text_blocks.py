"""Partitioning of documents into blocks of a few megabytes, and corpus-wide key counts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from musterbook.llm.arrays import sum_by_group
from musterbook.llm.columns import select_id_and_text
from musterbook.llm.parcels import MESSAGE_SCHEMA, Arrays, Shards
from musterbook.llm.workspace import ship_package, stage

BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 64


@dataclass(frozen=True)
class Block:
    """Whole documents in a deterministic order: ascending by id, nulls last."""

    number: int
    doc_ids: pa.Array
    digests: pa.Array
    texts: pa.Array

    @classmethod
    def of(cls, block_id: int, rows: pa.Table) -> "Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        return cls(
            block_id,
            *(rows[name].combine_chunks() for name in ("doc_id", "digest", "text"))
        )


@dataclass(frozen=True)
class TextBlocks:
    """A corpus partitioned into blocks. All passes within a job reuse one shuffle of the text.

    Documents are hash-partitioned by id and text, so duplicate texts are distributed evenly and a
    retried task sees the same documents. If rows with duplicate ids could overflow a block, the
    corpus is first staged with a unique row id and partitioned by that instead.
    """

    rows: DataFrame
    shards: Shards

    @classmethod
    def of(cls, docs_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "TextBlocks":
        """Measure the corpus size and assign each document to a block."""
        ship_package(docs_df.sparkSession)
        texts_df = select_id_and_text(docs_df)
        total_bytes, max_duplicate_bytes = _measure_text_bytes(texts_df)
        shards = Shards.holding(total_bytes, block_bytes)
        df = texts_df.withColumn("digest", xxhash64("text"))
        partition_cols = ["doc_id", "digest"]
        if max_duplicate_bytes > block_bytes:
            df = stage(df.withColumn("serial", monotonically_increasing_id()))
            partition_cols = ["serial"]
        shard = pmod(xxhash64(*partition_cols), lit(shards.count))
        return cls(df.withColumn("shard", shard).drop("serial"), shards)

    def visit(
        self, func: Callable[..., pa.Table], schema: str, *message_dfs: DataFrame
    ) -> DataFrame:
        """Call ``func(block, *records)`` per block, with its records from each of ``message_dfs``."""
        if not message_dfs:
            return self.shards.group(self.rows).applyInArrow(
                lambda key, rows: func(Block.of(key[0].as_py(), rows)), schema
            )
        return self.shards.meet(
            self.rows,
            list(message_dfs),
            lambda block_id, rows, *records: func(Block.of(block_id, rows), *records),
            schema,
        )

    def count_keys(self, key_func: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count 64-bit keys corpus-wide, returning messages for :func:`get_corpus_counts`.

        Counts are pre-aggregated per block to avoid hot keys. Only a key's shard and 32 more bits
        are shuffled, so about one key in ten thousand collides with another. A count is therefore
        never an underestimate, and is the same in every block that contains the key.
        """
        shards = self.shards

        def count_block_keys(block: Block) -> pa.Table:
            keys, counts = np.unique(key_func(block), return_counts=True)
            return shards.send(
                block.number, shards.of_hash(keys), key=keys.astype("u4"), n=counts
            )

        def merge_counts(shard: int, partials: Arrays) -> pa.Table:
            keys, inverse = np.unique(partials["key"], return_inverse=True)
            totals = sum_by_group(inverse, partials["n"], len(keys))
            return shards.send(
                shard, partials["source"], elsewhere=totals[inverse] - partials["n"]
            )

        return shards.receive(
            self.visit(count_block_keys, MESSAGE_SCHEMA), merge_counts, MESSAGE_SCHEMA
        )


def get_corpus_counts(keys: np.ndarray, records: Arrays) -> np.ndarray:
    """Return each key's corpus count, given a block's records from :meth:`TextBlocks.count_keys`."""
    _, inverse, local_counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (local_counts + records["elsewhere"])[inverse]


def _measure_text_bytes(texts_df: DataFrame) -> tuple[int, int]:
    """Return the total bytes, and the maximum bytes of any one id excluding its longest row."""
    size = octet_length("text") + _BYTES_PER_ROW
    per_id_df = texts_df.groupBy("doc_id").agg(
        F.sum(size).alias("size"), F.max(size).alias("longest")
    )
    total_bytes, max_duplicate_bytes = per_id_df.selectExpr(
        "sum(size)", "max(size - longest)"
    ).first()
    return total_bytes or 0, max_duplicate_bytes or 0
