"""Build frequency-ordered word n-gram sets and verify the exact Jaccard similarity of pairs."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from musterbook.llm import arrays
from musterbook.llm.parcels import Arrays
from musterbook.llm.text_blocks import Block, TextBlocks, get_corpus_counts

_HASH_BITS = 55
_FREQUENCY_BINS_PER_DOUBLING = 6
_SUFFIX_FILTER_DEPTH = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SETS_SCHEMA = "doc_id long, digest long, size long, set_key binary, tokens binary, prefix array<long>"


def build_shingle_sets(
    docs: DataFrame, ngram: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return ``doc_id, digest, size, set_key, tokens, prefix`` for each input row.

    A token holds an n-gram's document frequency bin in its high bits and the hash in its low bits,
    so rare n-grams sort first. N-grams unique to one document would sort first and never match, so
    they are omitted from both ``tokens`` and ``prefix``. If the remaining prefix is empty, the
    document cannot reach the threshold with any other, and the last three columns are null.
    """
    blocks = TextBlocks.of(docs, block_bytes)
    counts = blocks.count_keys(lambda block: _hash_shingles(block.texts, ngram)[0])
    return blocks.visit(
        lambda *args: _build_ordered_sets(*args, ngram, threshold), _SETS_SCHEMA, counts
    )


@dataclass(frozen=True)
class TokenSet:
    """A set's full ``size`` and its shared ``tokens``, as built by :func:`build_shingle_sets`."""

    size: int
    tokens: np.ndarray

    def overlap_if_similar(self, other: "TokenSet", threshold: Fraction) -> int:
        """Return the intersection size, or 0 if the Jaccard similarity is below ``threshold``.

        The prefixes are intersected first. The suffixes are only intersected if the suffix filter
        of Xiao et al. (2008) does not rule out reaching the required overlap.
        """
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        min_overlap = -(-numerator * (self.size + other.size) // denominator)
        boundary_token = min(
            self._last_of_prefix(threshold), other._last_of_prefix(threshold)
        )
        left, right = self.tokens, other.tokens
        i = left.searchsorted(boundary_token, "right")
        j = right.searchsorted(boundary_token, "right")
        overlap = _count_overlap(left[:i], right[:j])
        if (
            overlap
            + compute_overlap_upper_bound(left[i:], right[j:], _SUFFIX_FILTER_DEPTH)
            < min_overlap
        ):
            return 0
        overlap += _count_overlap(left[i:], right[j:])
        return overlap if overlap >= min_overlap else 0

    def _last_of_prefix(self, threshold: Fraction) -> int:
        return self.tokens[-_compute_min_overlap(self.size, threshold)]


def compute_overlap_upper_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Bound the overlap of two sorted sets by recursively partitioning them around a pivot."""
    if not depth or not len(left) or not len(right):
        return min(len(left), len(right))
    middle = len(left) // 2
    split_index = int(right.searchsorted(left[middle]))
    has_pivot = int(split_index < len(right) and right[split_index] == left[middle])
    bound_below_pivot = compute_overlap_upper_bound(
        left[:middle], right[:split_index], depth - 1
    )
    return (
        bound_below_pivot
        + has_pivot
        + compute_overlap_upper_bound(
            left[middle + 1 :], right[split_index + has_pivot :], depth - 1
        )
    )


def _hash_shingles(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes, concatenated, and the count per text."""
    hashes, word_ids, lengths = arrays.split_words(texts)
    # Zero-pad non-empty texts shorter than ``ngram`` words so that they produce one n-gram.
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, ngram), 0)
    offsets = arrays.lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(offsets[-1] + ngram, np.uint64)
    padded_hashes[arrays.concat_ranges(offsets[:-1], lengths)] = hashes[word_ids]
    ngram_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(ngram):
        ngram_hashes = (
            ngram_hashes ^ (ngram_hashes >> 32)
        ) * _HASH_MULTIPLIER + padded_hashes[shift : shift + len(ngram_hashes)]

    counts = np.maximum(padded_lengths - ngram + 1, 0)
    keys = arrays.mix64(ngram_hashes[arrays.concat_ranges(offsets[:-1], counts)])
    doc_indices = arrays.lengths_to_segment_ids(counts)
    for doc_keys in np.split(keys, np.cumsum(counts)):
        doc_keys.sort()
    is_distinct = arrays.mark_run_starts(keys, doc_indices)
    return keys[is_distinct], np.bincount(
        doc_indices[is_distinct], minlength=len(texts)
    )


def _build_ordered_sets(
    block: Block, counts: Arrays, ngram: int, threshold: Fraction
) -> pa.Table:
    keys, sizes = _hash_shingles(block.texts, ngram)
    frequencies = get_corpus_counts(keys, counts)
    offsets = arrays.lengths_to_offsets(sizes)
    shared_counts = np.diff(arrays.lengths_to_offsets(frequencies > 1)[offsets])
    prefix_lengths = (
        shared_counts - np.maximum(_compute_min_overlap(sizes, threshold), 1) + 1
    )

    set_keys, tokens, prefixes = ([None] * len(sizes) for _ in range(3))
    for doc_index in np.flatnonzero(prefix_lengths > 0):
        doc_keys, key_frequencies = (
            values[offsets[doc_index] : offsets[doc_index + 1]]
            for values in (keys, frequencies)
        )
        frequency_bins = (
            np.log2(key_frequencies) * _FREQUENCY_BINS_PER_DOUBLING
        ).astype(np.uint64)
        doc_tokens = (frequency_bins << _HASH_BITS | doc_keys >> 64 - _HASH_BITS).view(
            np.int64
        )
        sorted_tokens = np.sort(doc_tokens[key_frequencies > 1])
        set_keys[doc_index], tokens[doc_index] = (
            xxhash.xxh3_128_digest(doc_keys),
            sorted_tokens.tobytes(),
        )
        prefixes[doc_index] = sorted_tokens[: prefix_lengths[doc_index]]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "digest": block.digests,
            "size": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "tokens": pa.array(tokens, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def _compute_min_overlap(size, threshold: Fraction):
    """Return the minimum overlap a set of this size needs with any set to reach ``threshold``."""
    return -(-size * threshold.numerator // threshold.denominator)


def _count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.count_nonzero(arrays.find(right, left) >= 0))
