"""A static range asymmetric numeral system (Duda, 2013) with interleaved coders (Giesen, 2014).

Symbol ``i`` of a block is assigned to coder ``i % lanes``. The coders have 64-bit states and share
one stream of 32-bit words, so each step is vectorized across all coders. Every ``SEGMENT_STEPS``
steps, a checkpoint stores the states, the stream offset and the CRC-32 of the symbols up to the
next checkpoint. Each segment can therefore be decoded and verified independently.

Block layout (little-endian)::

    header       magic, symbols, lanes, steps per segment   4 x 4 bytes
    checkpoints  per segment: word offset, CRC-32, states   4 + 4 + 8 x lanes bytes
    stream       words                                      4 bytes each
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
SEGMENT_STEPS = 512
_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIII")
_WORD_BITS = 32
# States stay in [_STATE_LOWER_BOUND, _STATE_LOWER_BOUND << _WORD_BITS).
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or fails checksum verification."""


class FrequencyTable:
    """Symbol frequencies that sum to ``2 ** PRECISION_BITS``, shared by all blocks of a corpus."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = np.asarray(frequencies, np.uint64)
        if self.frequencies.sum() != 1 << PRECISION_BITS:
            raise ValueError(f"frequencies must sum to 2 ** {PRECISION_BITS}")
        self._starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts, giving every observed symbol a frequency of at least 1."""
        is_observed = counts > 0
        remaining_slots = (1 << PRECISION_BITS) - is_observed.sum()
        if remaining_slots < 0:
            raise ValueError(f"more than 2 ** {PRECISION_BITS} different symbols")
        frequencies = is_observed + np.floor(
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[np.argmax(counts)] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray, segment_steps: int = SEGMENT_STEPS) -> bytes:
        """Encode ``symbols`` as one self-contained block."""
        lanes = min(MAX_LANES, max(1, len(symbols) // (2 * SEGMENT_STEPS)))
        segment_size = lanes * segment_steps
        checkpoints = np.zeros(
            -(-len(symbols) // segment_size), _checkpoint_dtype(lanes)
        )
        states = np.full(lanes, _STATE_LOWER_BOUND, np.uint64)
        stream, num_words = [], 0
        # rANS decodes last in, first out, so encode the symbols in reverse.
        for offset in reversed(range(0, len(symbols), lanes)):
            step_symbols = symbols[offset : offset + lanes]
            frequency = self.frequencies.take(step_symbols)
            state = states[: len(step_symbols)]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - PRECISION_BITS))
            stream.append(state[renorm_lanes].astype("<u4"))
            num_words += len(renorm_lanes)
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION_BITS)
                + remainder
                + self._starts.take(step_symbols)
            )
            if offset % segment_size == 0:
                checkpoints[offset // segment_size] = (
                    num_words,
                    _checksum(symbols[offset : offset + segment_size]),
                    states,
                )
        checkpoints["word"] = num_words - checkpoints["word"]
        header = _HEADER.pack(_MAGIC, len(symbols), lanes, segment_steps)
        return b"".join([header, checkpoints.tobytes(), *reversed(stream)])

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode symbols ``[start, end)`` of a block from the nearest preceding checkpoint."""
        try:
            magic, num_symbols, lanes, segment_steps = _HEADER.unpack_from(block)
            segment_size = lanes * segment_steps
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(lanes),
                -(-num_symbols // segment_size),
                _HEADER.size,
            )
            stream = np.frombuffer(
                block, "<u4", offset=_HEADER.size + checkpoints.nbytes
            )
        except (struct.error, ValueError, ZeroDivisionError) as error:
            raise CorruptBlockError(
                "the block's header does not fit its size"
            ) from error
        if magic != _MAGIC:
            raise CorruptBlockError("not a block of this format")

        end = num_symbols if end is None else min(end, num_symbols)
        segments = [np.empty(0, "<u4")]
        for segment_index in range(start // segment_size, -(-end // segment_size)):
            size = min(segment_size, num_symbols - segment_index * segment_size)
            segments.append(
                self._decode_segment(stream, checkpoints[segment_index], size)
            )
        return np.concatenate(segments)[start % segment_size :][: max(0, end - start)]

    def _decode_segment(
        self, stream: np.ndarray, checkpoint: np.void, size: int
    ) -> np.ndarray:
        states = checkpoint["states"].copy()
        word_offset = int(checkpoint["word"])
        symbols = np.empty(size, "<u4")
        for offset in range(0, size, len(states)):
            state = states[: size - offset]
            slot = state & ((1 << PRECISION_BITS) - 1)
            symbols[offset : offset + len(state)] = step_symbols = self._symbol_at.take(
                slot.view(np.int64)
            )
            state >>= PRECISION_BITS
            state *= self.frequencies.take(step_symbols)
            state += slot - self._starts.take(step_symbols)
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if word_offset + len(renorm_lanes) > len(stream):
                raise CorruptBlockError("the block ends too early")
            state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | stream[
                word_offset : word_offset + len(renorm_lanes)
            ]
            word_offset += len(renorm_lanes)
        if _checksum(symbols) != checkpoint["crc32"]:
            raise CorruptBlockError("a segment fails its checksum")
        return symbols

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("crc32", "<u4"), ("states", "<u8", (lanes,))])


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))
