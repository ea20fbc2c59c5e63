"""Entropy-coded storage for token ids, sorted by ascending ``doc_id``.

A store is a directory of three Parquet datasets::

    blocks/       shard, shard_offset, first_doc_id, last_doc_id, doc_ids, lengths, payload
    shards/       shard, shard_start: the number of tokens in all earlier shards
    frequencies/  the frequency table used to encode all payloads; written last

Each shard covers a range of doc ids and is one part file. Each payload is a
:mod:`musterbook.llm.rans` block of whole documents, so payloads can be decoded in parallel.

Null doc ids sort first. Rows with duplicate ids are all stored, ordered by a hash of their tokens,
and may span shards. A document that exceeds the block size gets a larger block. Empty input
produces an empty, readable store.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from musterbook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    slice_batches,
)
from musterbook.llm.rans import FrequencyTable
from musterbook.llm.tokenizing import TokenizedDocuments
from musterbook.llm.workspace import Workspace, ship_package, wide_row_writer
from musterbook.session import shuffle_partitions

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 27
# Caps the size of the shard index, which is summed in a single task and broadcast to readers.
MAX_SHARDS = 1 << 20
_SORT_COLUMNS = ("doc_id", "ticket", "serial")
_BLOCKS_SCHEMA = """shard int, shard_offset long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, lengths array<long>, payload binary"""


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def write(
        self, documents: TokenizedDocuments, block_tokens: int = BLOCK_TOKENS
    ) -> None:
        """Count token frequencies, then sort and encode the documents. The store must not exist."""
        dtype = documents.vocabulary.dtype
        with Workspace(self.spark) as workspace:
            staged_df = workspace.stage(documents.numbered())
            counts = _count_ids(staged_df, dtype, documents.vocabulary.size)
            freq_table = FrequencyTable.from_counts(counts)
            num_shards = max(
                shuffle_partitions(self.spark), int(counts.sum()) // SHARD_TOKENS
            )
            blocks_df = (
                staged_df.repartitionByRange(
                    min(num_shards, MAX_SHARDS), *_SORT_COLUMNS
                )
                .sortWithinPartitions(*_SORT_COLUMNS)
                .select(*documents.rows.columns)
                .mapInArrow(
                    lambda batches: _encode_shard(
                        batches, freq_table, dtype, block_tokens
                    ),
                    _BLOCKS_SCHEMA,
                )
            )
            wide_row_writer(blocks_df).parquet(f"{self.path}/blocks")

        sizes_df = (
            self._blocks()
            .groupBy("shard")
            .agg(
                expr(
                    "sum(aggregate(lengths, 0L, (total, length) -> total + length)) AS size"
                )
            )
        )
        start = F.sum("size").over(Window.orderBy("shard")) - col("size")
        sizes_df.select("shard", start.alias("shard_start")).write.parquet(
            f"{self.path}/shards"
        )
        frequencies = lit(freq_table.frequencies.astype("<u4").tobytes()).alias(
            "frequencies"
        )
        self.spark.range(0, 1, 1, 1).select(frequencies).write.parquet(
            f"{self.path}/frequencies"
        )

    def read(self, doc_id_range: tuple[int, int] | None = None) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, with token ids as little-endian uint32.

        ``start`` is the number of tokens before the document. Given an inclusive ``doc_id_range``,
        only the segments containing those documents are decoded. A corrupt block fails the read.
        """
        ship_package(self.spark)
        freq_bytes = (
            self.spark.read.parquet(f"{self.path}/frequencies").first().frequencies
        )
        freq_table = FrequencyTable(np.frombuffer(freq_bytes, "<u4"))
        blocks_df = self._blocks()
        if doc_id_range:
            low, high = doc_id_range
            blocks_df = blocks_df.filter(
                f"last_doc_id >= {low} AND (first_doc_id IS NULL OR first_doc_id <= {high})"
            )
        return (
            blocks_df.join(
                broadcast(self.spark.read.parquet(f"{self.path}/shards")), "shard"
            )
            .selectExpr(
                "shard_start + shard_offset AS start", "doc_ids", "lengths", "payload"
            )
            .mapInArrow(
                lambda batches: _decode_blocks(batches, freq_table, doc_id_range),
                "doc_id long, start long, n_tokens long, ids binary",
            )
        )

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{self.path}/blocks")


def _count_ids(df: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids", BLOCK_TOKENS * dtype.itemsize):
            counts += np.bincount(
                to_bytes_and_offsets(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = df.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    freq_table: FrequencyTable,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for block in slice_batches(batches, "ids", block_tokens * dtype.itemsize):
        ids = to_bytes_and_offsets(block["ids"])[0].view(dtype)
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "shard_offset": [offset],
                "first_doc_id": block["doc_id"][:1],
                "last_doc_id": block["doc_id"][-1:],
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "lengths": pa.ListArray.from_arrays([0, len(block)], block["n_tokens"]),
                "payload": [freq_table.encode(ids)],
            }
        )
        offset += len(ids)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
    freq_table: FrequencyTable,
    doc_id_range: tuple[int, int] | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, payload in zip(*batch.columns):
            doc_ids = doc_ids.values
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            first, end = 0, len(doc_ids)
            if doc_id_range:
                non_null_ids = doc_ids.drop_null().to_numpy()
                first = doc_ids.null_count + np.searchsorted(
                    non_null_ids, doc_id_range[0]
                )
                end = max(
                    first,
                    doc_ids.null_count
                    + np.searchsorted(non_null_ids, doc_id_range[1], "right"),
                )
            offsets = offsets[first : end + 1]
            ids = freq_table.decode(payload.as_py(), int(offsets[0]), int(offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[first:end],
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets - offsets[0]),
                }
            )
