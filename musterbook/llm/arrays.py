"""NumPy and Arrow routines that tasks share."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all the others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: the sum of its eight-byte parts, each mixed with its place."""
    data, offsets = to_bytes_and_offsets(strings)
    lengths = np.diff(offsets)
    parts = lengths // 8 + 1
    skipped = concat_ranges(0, parts) * 8
    left = (np.repeat(lengths, parts) - skipped).astype(np.uint64)
    octets = sliding_int64_windows(data, "<u8")[
        np.repeat(offsets[:-1], parts) + skipped
    ]
    own = octets & _LOW_BYTE_MASKS[np.minimum(left, 8)]
    return np.add.reduceat(mix64(own ^ mix64(left + 1)), lengths_to_offsets(parts)[:-1])


def sliding_int64_windows(text: np.ndarray, dtype: str) -> np.ndarray:
    """The eight bytes from each position, and from the end, as numbers; zeros lie beyond it."""
    padded = np.append(text, np.zeros(8, np.uint8))
    return np.ndarray(len(text) + 1, dtype, padded, strides=(1,))


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets between them, without a copy."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between ``offsets``, each as one binary value."""
    buffers = [
        (offsets * values.itemsize).astype(np.int64),
        np.ascontiguousarray(values),
    ]
    joined = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return joined.cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of stretches laid end to end, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before; the first always does."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def sum_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The integer total of ``values`` in each of ``count`` groups."""
    return np.bincount(groups, values, count).astype(np.int64)


def find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, at, -1)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each part has about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        firsts = np.flatnonzero(
            mark_run_starts(lengths_to_offsets(lengths)[:-1] // size)
        ).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower A-Z and split at ASCII white space.

    Returns the hashes of the distinct words, every word as an index into them, and the number of
    words in each text.
    """
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pieces.flatten().dictionary_encode()
    words = encoded.indices.to_numpy()
    # White space at either end of a text leaves an empty piece.
    present = pc.binary_length(encoded.dictionary).to_numpy()[words] > 0
    lengths = np.diff(lengths_to_offsets(present)[pieces.offsets.to_numpy()])
    return hash_strings(encoded.dictionary), words[present], lengths
