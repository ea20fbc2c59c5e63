"""Exact substring deduplication across documents, using a partitioned suffix array.

Only the first ``min_length`` bytes of a suffix are compared: its *window*. The suffix array is
partitioned by each window's *anchor* (its minimizer, the q-gram with the smallest hash), so equal
windows land in the same shard. Adjacent windows usually share an anchor and are shuffled together
as one *fragment* of text.

1. Count the anchors. A unique anchor is a singleton bucket and needs no sorting, so the text
   around it is not shuffled.
2. Deduplicate the remaining fragments within each block and partition them by anchor. To avoid
   skew, windows with a hot anchor are partitioned individually by a hash of all their bytes.
3. Sort each shard's suffixes by bucket-pointer refinement, and flag the windows whose bucket also
   contains a window from an earlier document.
4. Remove the flagged windows from each block.

Hashes are used only for partitioning. Equality is always checked on the bytes themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from musterbook.llm import arrays
from musterbook.llm.parcels import MESSAGE_SCHEMA, Arrays, Shards
from musterbook.llm.suffix_buckets import compute_bucket_pointers
from musterbook.llm.text_blocks import BLOCK_BYTES, Block, TextBlocks, get_corpus_counts

MIN_LENGTH = 50
HOT_ANCHOR_THRESHOLD = 1 << 14
# A fragment's duplicate mask has one bit per window.
_MAX_WINDOWS = 32
_CHUNK_BYTES = 1 << 15
_FRAGMENTS_PER_BATCH = 1 << 18
_SORT_BYTES = 1 << 20
_LOTS = 256
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RESULT_SCHEMA = """doc_id long, n_bytes long, removed array<struct<start: long, end: long>>,
    kept binary, text string"""


def remove_duplicate_substrings(
    docs_df: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Deduplicate substrings, returning ``doc_id, n_bytes, removed, kept, text`` per input row.

    A byte is removed if it lies in a ``min_length``-byte window that also occurs in the original
    text of a document with a smaller id. ``removed`` lists the maximal spans of such bytes,
    ``kept`` holds the remaining bytes, and ``text`` is ``kept`` without partial UTF-8 characters.

    Null text is treated as empty, and null ids sort last. Repeats within a document, or between
    rows that share an id, do not count as duplicates. Empty input returns no rows.
    ``block_bytes`` and ``hot_anchor`` only affect partitioning, not the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    blocks = TextBlocks.of(docs_df, block_bytes)
    steps = _DedupSteps(min_length, hot_anchor, blocks.shards)
    counts_df = blocks.count_keys(lambda block: steps.fragments(block).keys)
    candidates_df = blocks.visit(steps.send_shared, MESSAGE_SCHEMA, counts_df)
    duplicates_df = blocks.shards.receive(candidates_df, steps.judge, MESSAGE_SCHEMA)
    return blocks.visit(steps.cut, _RESULT_SCHEMA, counts_df, duplicates_df)


class _Fragments(NamedTuple):
    """Runs of consecutive windows in a block, with their partition keys."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[selection] for column in self))

    def cut_to(self, max_windows: np.ndarray) -> tuple["_Fragments", np.ndarray]:
        """Split into parts of at most ``max_windows`` windows; also return their parent indices."""
        part_counts = -(-self.windows // max_windows)
        parents = arrays.lengths_to_segment_ids(part_counts)
        offsets = arrays.concat_ranges(0, part_counts) * max_windows[parents]
        window_counts = np.minimum(
            self.windows[parents] - offsets, max_windows[parents]
        )
        return (
            _Fragments(
                self.starts[parents] + offsets, window_counts, self.keys[parents]
            ),
            parents,
        )


@dataclass(frozen=True)
class _DedupSteps:
    """The per-block and per-shard deduplication steps that run on executors."""

    length: int
    hot_anchor: int
    shards: Shards

    def fragments(self, block: Block) -> _Fragments:
        """Group all of the block's windows into runs that share an anchor."""
        data, offsets = arrays.to_bytes_and_offsets(block.texts)
        num_windows = max(0, len(data) - self.length + 1)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = is_start[np.maximum(offsets - self.length + 1, 0)] = True
        keys = [np.empty(0, np.uint64)]
        for start in range(0, num_windows, _CHUNK_BYTES):
            anchors = _compute_anchors(
                data[start : start + _CHUNK_BYTES + self.length - 1], self.length
            )
            chunk_is_start = is_start[start : start + len(anchors)]
            chunk_is_start |= arrays.mark_run_starts(anchors)
            keys.append(anchors[chunk_is_start])
        starts = np.flatnonzero(is_start[:num_windows])
        runs = _Fragments(
            starts,
            np.diff(starts, append=num_windows),
            arrays.mix64(np.concatenate(keys)),
        )
        runs = runs.take(
            starts + self.length <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        return runs.cut_to(np.full(len(runs.starts), _MAX_WINDOWS))[0]

    def send_shared(self, block: Block, counts: Arrays) -> pa.Table:
        """Build messages with the first occurrence of each fragment whose anchor is not unique."""
        messages = []
        for fragments, contents, doc_ids, first_indices in self._shared(block, counts):
            is_first = first_indices == np.arange(len(first_indices))
            starts, _, keys = fragments.take(is_first)
            records = {
                "content": contents[is_first],
                "doc_id": doc_ids[is_first],
                "start": starts,
            }
            subpartitions = (keys % _LOTS).astype(np.uint8)
            messages.append(
                self.shards.send(
                    block.number,
                    self.shards.of_hash(keys),
                    lot=subpartitions,
                    **records
                )
            )
        return pa.concat_tables(messages)

    def judge(self, shard: int, records: Arrays) -> pa.Table:
        """Sort a shard's suffixes in batches of anchors, and report the duplicate windows."""
        contents = records["content"]
        doc_ids = records["doc_id"]
        num_batches = min(_LOTS, contents.size // _SORT_BYTES + 1)
        batch_ids = records["lot"].astype(np.int64) % num_batches
        masks = np.zeros(len(contents), "<u4")
        for batch_id in range(num_batches):
            indices = np.flatnonzero(batch_ids == batch_id)
            masks[indices] = _mark_duplicate_windows(
                contents[indices], doc_ids[indices], self.length
            )
        block_ids, starts, masks = (
            arr[masks > 0] for arr in (records["source"], records["start"], masks)
        )
        return self.shards.send(shard, block_ids, start=starts, mask=masks)

    def cut(self, block: Block, counts: Arrays, duplicates: Arrays) -> pa.Table:
        """Return the block's documents with their duplicate windows removed."""
        order = np.argsort(duplicates["start"])
        sorted_starts = duplicates["start"][order]
        sorted_masks = np.append(duplicates["mask"][order], 0)
        is_duplicate = np.zeros(len(arrays.to_bytes_and_offsets(block.texts)[0]), bool)
        for (starts, window_counts, _), _, doc_ids, first_indices in self._shared(
            block, counts
        ):
            # Only a fragment's first occurrence was sent; its copies fall in the same buckets.
            masks = sorted_masks[arrays.find(sorted_starts, starts[first_indices])]
            masks = np.where(
                doc_ids > doc_ids[first_indices], (1 << window_counts) - 1, masks
            )
            for window in range(_MAX_WINDOWS):
                is_duplicate[starts[masks >> window & 1 == 1] + window] = True
        return _remove_windows(block, np.flatnonzero(is_duplicate), self.length)

    def _shared(
        self, block: Block, counts: Arrays
    ) -> Iterator[tuple[_Fragments, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate fragments, contents, doc ids and first-occurrence indices."""
        data, offsets = arrays.to_bytes_and_offsets(block.texts)
        width = self.length + _MAX_WINDOWS
        byte_windows = sliding_window_view(
            np.append(data, np.zeros(width, np.uint8)), width
        )
        doc_ids = block.doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()

        all_fragments = self.fragments(block)
        totals = get_corpus_counts(all_fragments.keys, counts)
        candidates = all_fragments.take(totals > 1)
        is_hot = totals[totals > 1] > self.hot_anchor
        batch_ids = (
            np.cumsum(np.where(is_hot, candidates.windows, 1)) // _FRAGMENTS_PER_BATCH
        )
        for batch in np.split(
            np.arange(len(is_hot)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            fragments, parents = candidates.take(batch).cut_to(
                np.where(is_hot[batch], 1, _MAX_WINDOWS)
            )
            # Row layout: the fragment's bytes, zero padding, then its window count in the last byte.
            contents = byte_windows[fragments.starts]
            contents *= (
                np.arange(width) < (fragments.windows + self.length - 1)[:, None]
            )
            contents[:, -1] = fragments.windows
            needs_rehash = is_hot[batch][parents]
            fragments.keys[needs_rehash] = _hash_rows(
                contents[needs_rehash, : self.length]
            )
            doc_indices = np.searchsorted(offsets, fragments.starts, "right") - 1
            first_indices, group_ids = _find_unique_rows(contents)
            yield fragments, contents, doc_ids[doc_indices], first_indices[group_ids]


def _compute_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum q-gram hash, where q is about half the window length."""
    q = max(length // 16 * 8, min(8, -(-length // 2)))
    packed_bytes = arrays.sliding_int64_windows(data, "<u8") << 8 * max(0, 8 - q)
    hashes = np.zeros(len(data) - q + 1, np.uint64)
    for offset in range(0, q, 8):
        hashes ^= packed_bytes[offset : offset + len(hashes)]
        hashes ^= hashes >> 32
        hashes *= _HASH_MULTIPLIER
    covered = q
    while covered < length:
        step = min(covered - q + 1, length - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def _mark_duplicate_windows(
    contents: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return a bitmask per fragment of the windows whose bucket contains a smaller ``doc_id``."""
    first_indices, group_ids = _find_unique_rows(contents)
    min_doc_ids = _min_by_group(group_ids, doc_ids, len(first_indices))
    window_counts = contents[first_indices, -1].astype(np.int64)
    sizes = window_counts + length - 1
    text = contents[first_indices][np.arange(contents.shape[1]) < sizes[:, None]]
    suffix_lengths = np.repeat(sizes, sizes) - arrays.concat_ranges(0, sizes)

    buckets = compute_bucket_pointers(text, suffix_lengths, length)[
        suffix_lengths >= length
    ]
    window_min_doc_ids = np.full((len(first_indices), _MAX_WINDOWS), _NULL_ID_SENTINEL)
    window_min_doc_ids[np.arange(_MAX_WINDOWS) < window_counts[:, None]] = (
        _min_by_group(buckets, np.repeat(min_doc_ids, window_counts), len(text))[
            buckets
        ]
    )
    is_duplicate = window_min_doc_ids[group_ids] < doc_ids[:, None]
    return np.packbits(is_duplicate, axis=1, bitorder="little").view("<u4").ravel()


def _remove_windows(block: Block, window_starts: np.ndarray, length: int) -> pa.Table:
    data, offsets = arrays.to_bytes_and_offsets(block.texts)
    doc_indices = np.searchsorted(offsets, window_starts, "right") - 1
    is_span_start = arrays.mark_run_starts(doc_indices)
    is_span_start[1:] |= np.diff(window_starts) > length
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + length
    doc_indices = doc_indices[is_span_start]

    coverage_deltas = np.zeros(len(data) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[ends] -= 1
    sizes = np.diff(offsets)
    retained_bytes = arrays.to_binary_array(
        data[np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0],
        arrays.lengths_to_offsets(
            sizes - arrays.sum_by_group(doc_indices, ends - starts, len(sizes))
        ),
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets))).astype(
        np.int32
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": retained_bytes,
            "text": [raw.decode(errors="ignore") for raw in retained_bytes.to_pylist()],
        }
    )


def _find_unique_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows, returning each group's first row index and each row's group id."""
    encoded = _rows_to_binary(matrix).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    return (
        _min_by_group(group_ids, np.arange(len(matrix)), len(encoded.dictionary)),
        group_ids,
    )


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    return arrays.hash_strings(_rows_to_binary(matrix))


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    minimums = np.full(num_groups, _NULL_ID_SENTINEL)
    np.minimum.at(minimums, group_ids, values)
    return minimums
