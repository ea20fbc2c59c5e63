"""Shuffle large numbers of small records by packing thousands of them into each row.

A corpus has several times more shingles or word pairs than it has kilobytes, and Spark's per-row
overhead exceeds the size of such a record. Each task therefore packs all its records for a shard
into one *message* of compressed columns, and Spark groups the messages by shard. Shard size is
fixed; the number of shards grows with the corpus.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit

from musterbook.llm.arrays import mark_run_starts
from musterbook.operators.rows import union_by_name
from musterbook.session import shuffle_partitions

MESSAGE_SCHEMA = "shard long, arrays binary"
FAN_OUT = 512
# Starting a Python task costs about as much as light processing of one shard.
_SHARDS_PER_TASK = 6

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Shards:
    """Routes records to shards numbered 0 to ``count - 1``.

    Each task writes at most ``fan_out`` messages. With more shards than that, records are shuffled
    in multiple hops, as in a radix sort, so messages stay large regardless of the shard count.
    """

    count: int
    fan_out: int

    @classmethod
    def holding(cls, total: int, shard_size: int) -> "Shards":
        """Create enough shards to hold ``total`` at about ``shard_size`` per shard."""
        return cls(max(1, -(-total // shard_size)), FAN_OUT)

    def of_hash(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition 64-bit hashes into shard ids, preserving hash order."""
        return ((hashes >> 32) * self.count >> 32).astype(np.int64)

    def send(self, source: int, targets: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Build the messages that route each record to its shard in ``targets``."""
        records = {
            "source": np.broadcast_to(source, len(targets)),
            "target": targets,
            **columns,
        }
        return _route_records(records, source, self._spans()[0])

    def receive(
        self,
        messages_df: DataFrame,
        func: Callable[[int, Arrays], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``func(shard, records)`` for every shard that received records."""
        return self.group(self._routed(messages_df)).applyInArrow(
            lambda key, messages: func(
                key[0].as_py(), _read_messages_by_source(messages)
            ),
            schema,
        )

    def meet(
        self,
        rows: DataFrame,
        message_dfs: list[DataFrame],
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``rows`` with ``message_dfs`` by shard and apply ``func`` to each group.

        Calls ``func(shard, shard_rows, *records)``, with one set of records per message DataFrame.
        """
        kinds = range(len(message_dfs))

        def process_shard(
            key: tuple[pa.Scalar], shard_rows: pa.Table, messages: pa.Table
        ) -> pa.Table:
            message_kinds = messages["kind"].to_numpy()
            return func(
                key[0].as_py(),
                shard_rows,
                *(
                    _read_messages_by_source(messages.filter(message_kinds == k))
                    for k in kinds
                ),
            )

        tagged_dfs = (
            self._routed(message_dfs[kind]).withColumn("kind", lit(kind))
            for kind in kinds
        )
        return (
            self.group(rows)
            .cogroup(self.group(union_by_name(*tagged_dfs)))
            .applyInArrow(process_shard, schema)
        )

    def group(self, rows: DataFrame) -> GroupedData:
        """Group by ``shard``, assigning shards round-robin; hashing so few keys causes skew."""
        spark = rows.sparkSession
        num_tasks = max(
            spark.sparkContext.defaultParallelism, self.count // _SHARDS_PER_TASK
        )
        keyed_df = rows.withColumn("shard", col("shard").cast("int"))
        partitioned_df = keyed_df.repartitionById(
            min(num_tasks, shuffle_partitions(spark)), "shard"
        )
        return partitioned_df.groupBy("shard")

    def _routed(self, messages_df: DataFrame) -> DataFrame:
        for span in self._spans()[1:]:
            messages_df = self.group(messages_df).applyInArrow(
                _make_relay(span), MESSAGE_SCHEMA
            )
        return messages_df

    def _spans(self) -> list[int]:
        """Return the number of possible target shards left for a record after each hop."""
        hops = 1
        while self.fan_out**hops < self.count:
            hops += 1
        radix = math.ceil(self.count ** (1 / hops))
        return [radix**remaining_hops for remaining_hops in reversed(range(hops))]


def map_packed_rows(
    rows: DataFrame, column: str, func: Callable[[int, Arrays], pa.Table], schema: str
) -> DataFrame:
    """Unpack ``column`` and call ``func(shard, arrays)`` for each row, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed in zip(*batch.columns):
                yield from func(shard.as_py(), unpack(packed.as_py())).to_batches()

    return rows.select("shard", column).mapInArrow(process_batches, schema)


def restore_request_order(responses: Arrays, targets: np.ndarray) -> Arrays:
    """Reorder responses, one per request, to match the requests sent to ``targets``."""
    inverse_order = np.empty(len(targets), np.int64)
    inverse_order[_stable_argsort(targets)] = np.arange(len(targets))
    return {
        name: values[inverse_order]
        for name, values in responses.items()
        if name != "source"
    }


def pack(arrays: Arrays) -> bytes:
    """Compress arrays one byte plane at a time, which works well for small or sorted values."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    layout, chunks = [], []
    for name, values in arrays.items():
        raw = np.ascontiguousarray(values).reshape(-1).view(f"<u{values.itemsize}")
        min_value, max_value = (int(raw.min()), int(raw.max())) if raw.size else (0, 0)
        width = -(-(max_value - min_value).bit_length() // 8)
        layout.append([name, values.dtype.str, values.shape, min_value, width])
        deltas = raw - min_value
        for plane in range(width):
            chunks.append(compressor.compress((deltas >> 8 * plane).astype(np.uint8)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([json.dumps(layout).encode(), b"\n", *chunks, compressor.flush()])


def unpack(packed: bytes) -> Arrays:
    """Decompress arrays serialized by :func:`pack`."""
    layout, _, body = packed.partition(b"\n")
    planes = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(body), np.uint8
    )
    arrays, offset = {}, 0
    for name, dtype, shape, min_value, width in json.loads(layout):
        size = math.prod(shape)
        itemsize = np.dtype(dtype).itemsize
        value_bytes = np.zeros((size, itemsize), np.uint8)
        for plane in range(width):
            value_bytes[:, plane] = planes[offset : offset + size]
            offset += size
        arrays[name] = (
            (value_bytes.view(f"<u{itemsize}") + min_value).view(dtype).reshape(shape)
        )
    return arrays


def _route_records(records: Arrays, sender: int, span: int) -> pa.Table:
    """Build one message per range of ``span`` shards, spreading senders round-robin within it."""
    next_hops = (
        records["target"] // span * span + sender % span
        if span > 1
        else records.pop("target")
    )
    order = _stable_argsort(next_hops)
    group_starts = np.flatnonzero(mark_run_starts(next_hops[order]))
    payloads = [
        pack({name: values[indices] for name, values in records.items()})
        for indices in np.split(order, group_starts)[1:]
    ]
    return pa.table(
        {
            "shard": next_hops[order[group_starts]],
            "arrays": pa.array(payloads, pa.binary()),
        }
    )


def _make_relay(span: int) -> Callable[[tuple[pa.Scalar], pa.Table], pa.Table]:
    return lambda key, messages: _route_records(
        _concat_messages(messages), key[0].as_py(), span
    )


def _read_messages_by_source(messages: pa.Table) -> Arrays:
    """Return records sorted by ``source``, then send order. Empty input gives empty columns."""
    if not len(messages):
        return defaultdict(lambda: np.empty(0, np.int64))
    records = _concat_messages(messages)
    order = _stable_argsort(records["source"])
    return {name: records.pop(name)[order] for name in list(records)}


def _concat_messages(messages: pa.Table) -> Arrays:
    parts = [unpack(packed.as_py()) for packed in messages["arrays"]]
    parts.sort(key=lambda part: part["source"][0])
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    # Downcast first, because NumPy sorts narrow integer types in linear time.
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )
