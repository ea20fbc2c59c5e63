"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), to a given depth."""

import numpy as np

from musterbook.llm.arrays import sliding_int64_windows, mark_run_starts

_QGRAM_LENGTH = 8


def compute_bucket_pointers(
    text: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array.

    ``suffix_lengths`` is the number of bytes from each position to the end of its string. For
    suffixes of at least ``depth`` bytes, pointers compare the same as their first ``depth`` bytes.

    Suffixes are first bucketed by their leading q-gram. Each bucket with multiple suffixes is then
    sorted by the pointers of the suffixes at a later offset. Since those pointers have just been
    refined themselves, each iteration doubles the sorted depth without comparing any text.
    """
    q = min(_QGRAM_LENGTH, depth)
    suffixes = np.flatnonzero(suffix_lengths >= q)
    qgrams = sliding_int64_windows(text, ">u8")[suffixes].astype(np.uint64) >> 8 * (
        _QGRAM_LENGTH - q
    )
    pointers = np.zeros(len(text), np.int64)
    _refine_buckets(pointers, suffix_lengths, suffixes, qgrams, q, depth)
    return pointers


def _refine_buckets(
    pointers: np.ndarray,
    suffix_lengths: np.ndarray,
    suffixes: np.ndarray,
    keys: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> None:
    """Split buckets by ``keys``, sorting them to ``sorted_depth`` bytes, then recurse to ``depth``."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    is_start = mark_run_starts(keys[order])
    buckets = pointers[suffixes]
    pointers[suffixes] = (
        buckets
        + _find_run_starts(is_start)
        - _find_run_starts(mark_run_starts(buckets))
    )

    offset = min(sorted_depth, depth - sorted_depth)
    is_singleton = is_start & np.roll(is_start, -1)
    unsorted = suffixes[
        ~is_singleton & (suffix_lengths[suffixes] >= sorted_depth + offset)
    ]
    if offset and len(unsorted):
        keys = pointers[unsorted] * len(pointers) + pointers[unsorted + offset]
        _refine_buckets(
            pointers, suffix_lengths, unsorted, keys, sorted_depth + offset, depth
        )


def _find_run_starts(is_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)
