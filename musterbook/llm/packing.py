"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A document fills as many whole sequences as it can, and its remainder is placed online. An array
counts the open sequences at each fill level; the remainder goes to the level, or to a new sequence,
that minimizes the sum of the squared counts. Documents are hash-partitioned into streams of bounded
size, which are packed in parallel using only document lengths; token ids are moved once, afterwards.

Every token belongs to exactly one chunk, and a sequence's chunks are contiguous from offset 0. A
null or empty text yields one chunk containing only the end token. Rows with null or duplicate ids
are packed like any others. Ties go to the fullest sequence. Empty input produces no chunks.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, rpad, sort_array, xxhash64

from musterbook.llm.arrays import to_binary_array, to_bytes_and_offsets, slice_batches
from musterbook.llm.tokenizing import TokenizedDocuments
from musterbook.llm.workspace import stage
from musterbook.operators.ordering import add_row_numbers

SEQUENCE_LENGTH = 2048
DOCUMENTS_PER_STREAM = 1 << 14
MIN_SPLIT_LENGTH = 16
_STREAM_SHIFT = 32
_SLICE_BYTES = 4 << 20
_PLACEMENT_COLUMNS = ("serial", "start", "length", "sequence_id", "offset")


class DocumentChunk(NamedTuple):
    """A contiguous range of one document's token ids."""

    document: int
    start: int
    length: int


@dataclass(eq=False)
class PackedSequence:
    """A training sequence being filled with document chunks."""

    pieces: list[DocumentChunk] = field(default_factory=list)
    level: int = 0

    def add(self, chunk: DocumentChunk) -> None:
        self.pieces.append(chunk)
        self.level += chunk.length

    def take(self, length: int) -> DocumentChunk:
        """Remove and return the last ``length`` tokens, which must all be in the last chunk."""
        last = self.pieces.pop()
        self.level -= last.length
        if length < last.length:
            self.add(last._replace(length=last.length - length))
        return DocumentChunk(last.document, last.start + last.length - length, length)


class SumOfSquaresPacker:
    """An online bin packer that places chunks one at a time and moves none until :meth:`finish`."""

    def __init__(self, capacity: int) -> None:
        self.windows: list[PackedSequence] = []
        self._capacity = capacity
        self._open_at = [[] for _ in range(capacity)]
        self._counts = np.zeros(capacity + 1, np.int64)

    def add_document(self, document: int, length: int) -> None:
        """Place a document's full-length chunks, followed by its remainder."""
        for start in range(0, length, self._capacity):
            chunk = DocumentChunk(document, start, min(self._capacity, length - start))
            level = self._best_level(chunk.length)
            if level:
                sequence = self._open_at[level].pop()
                self._counts[level] -= 1
            else:
                self.windows.append(sequence := PackedSequence())
            sequence.add(chunk)
            if sequence.level < self._capacity:
                self._open_at[sequence.level].append(sequence)
                self._counts[sequence.level] += 1

    def finish(self, min_cut: int | None) -> list[PackedSequence]:
        """End the stream and compact it by moving tokens from the emptiest sequences into the others.

        Chunks are never split into parts shorter than ``min_cut``. Pass None to skip compaction.
        """
        open_sequences = (
            [sequence for bucket in self._open_at for sequence in bucket]
            if min_cut
            else []
        )
        source_idx = 0
        target_idx = len(open_sequences) - 1
        while source_idx < target_idx:
            source = open_sequences[source_idx]
            target = open_sequences[target_idx]
            free_space = self._capacity - target.level
            length = source.pieces[-1].length
            move_length = (
                length if length <= free_space else min(free_space, length - min_cut)
            )
            if move_length == length or move_length >= min_cut:
                target.add(source.take(move_length))
                source_idx += not source.pieces
            else:
                target_idx -= 1
        return [sequence for sequence in self.windows if sequence.pieces]

    def _best_level(self, length: int) -> int:
        """Return the fill level (0 for a new sequence) that minimizes the sum of squared counts."""
        source_counts = self._counts[: self._capacity - length + 1]
        cost_deltas = 2 * self._counts[length:] + 1.0
        # Full sequences and unopened sequences do not count towards the sum.
        cost_deltas[-1] = 0
        cost_deltas[1:] += np.where(
            source_counts[1:] > 0, 1 - 2 * source_counts[1:], np.inf
        )
        return len(cost_deltas) - 1 - int(cost_deltas[::-1].argmin())


def pack(
    documents: TokenizedDocuments,
    window: int = SEQUENCE_LENGTH,
    stream_documents: int = DOCUMENTS_PER_STREAM,
    min_cut: int | None = MIN_SPLIT_LENGTH,
) -> DataFrame:
    """Return one row per packed chunk: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive,
    and do not depend on how the input is partitioned. For ``min_cut``, see
    :meth:`SumOfSquaresPacker.finish`.
    """
    if window < 1:
        raise ValueError("a window must hold at least one id")
    dtype = documents.vocabulary.dtype
    numbered_docs = stage(documents.numbered())
    num_streams = max(1, -(-numbered_docs.count() // stream_documents))

    def pack_stream(stream_key: tuple[pa.Scalar], docs: pa.Table) -> pa.Table:
        docs = docs.sort_by([("ticket", "ascending"), ("serial", "ascending")])
        packer = SumOfSquaresPacker(window)
        for doc in zip(docs["serial"].to_pylist(), docs["n_tokens"].to_pylist()):
            packer.add_document(*doc)
        placement_rows = _iter_placements(
            packer.finish(min_cut), stream_key[0].as_py() << _STREAM_SHIFT
        )
        return pa.table(
            list(np.array(list(placement_rows), np.int64).T), names=_PLACEMENT_COLUMNS
        )

    def cast_ids_to_uint32(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", _SLICE_BYTES):
            data, offsets = to_bytes_and_offsets(batch["ids"])
            uint32_ids = to_binary_array(
                data.view(dtype).astype("<u4"), offsets // dtype.itemsize
            )
            yield batch.set_column(batch.num_columns - 1, "ids", uint32_ids)

    # Salt the hash with the copy number, or duplicate rows would all land in the same stream.
    placements = (
        add_row_numbers(
            numbered_docs.drop("doc_id", "ids"),
            ["serial"],
            ["ticket"],
            "copy",
            row_id=["serial"],
        )
        .withColumn("ticket", xxhash64("ticket", "copy"))
        .selectExpr(
            f"pmod(ticket, {num_streams}) AS stream", "ticket", "serial", "n_tokens"
        )
        .groupBy("stream")
        .applyInArrow(
            pack_stream, ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
        )
    )
    chunks = numbered_docs.join(placements, "serial").selectExpr(
        "doc_id",
        "start",
        "length",
        "n_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        f"substring(ids, start * {dtype.itemsize} + 1, length * {dtype.itemsize}) AS ids",
    )
    return chunks.mapInArrow(cast_ids_to_uint32, chunks.schema)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``sequence_id, n_tokens``, padded ``ids``, and chunk ``offsets``."""
    padding = lit(pad_id.to_bytes(4, "little"))
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(concatenated_ids, 4 * window, padding).alias("ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def _iter_placements(
    sequences: list[PackedSequence], first_id: int
) -> Iterator[tuple[int, ...]]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for chunk in sequence.pieces:
            yield *chunk, sequence_id, offset
            offset += chunk.length
