"""Tokenization of whole documents using a ``tokenizers`` file."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from musterbook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    slice_batches,
)
from musterbook.llm.columns import doc_id, sanitize_utf8
from musterbook.llm.workspace import ship_package

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_SLICE_BYTES = 4 << 20
_MEMO_BYTES = 48 << 20
_MEMO_CHUNKS = 64
_WORDS_PER_CALL = 512
_WORDS_PER_TEXT = 32
_PLAIN_WORD_PATTERN = r"^[ \n]\pL+$"
# How byte-level vocabularies represent the space and the line feed.
_WORD_START_MARKERS = ("Ġ", "Ċ")
# Synthetic texts covering whitespace edge cases where pre-tokenization could go wrong.
_PROBE_TEXTS = [
    "It's  a\n\nTest, 1 23.\n 'll \t x\xa0 y\u3000\nÉ \u0301Σ 語 ",
    " a",
    "\n",
    "b., c",
]

_WordEncodings = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, and the little-endian dtype that fits its token ids."""

    definition: str
    size: int

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Only the driver needs the file; executors receive its content through Spark.
        """
        definition = Path(
            directory or os.environ[TOKENIZER_DIR_ENV_VAR], name
        ).read_text("utf-8")
        return cls(
            definition, max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        )

    def id_of(self, token: str) -> int:
        """Return the id of a single token, such as a special token."""
        token_id = Tokenizer.from_str(self.definition).token_to_id(token)
        if token_id is None:
            raise ValueError(f"{token!r} is not a token of this vocabulary")
        return token_id

    @property
    def dtype(self) -> np.dtype:
        """The token id dtype: uint16 if all ids fit, otherwise uint32."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class TokenizedDocuments:
    """``rows`` of ``doc_id, n_tokens, ids``, where ``ids`` is binary in the vocabulary's dtype."""

    rows: DataFrame
    vocabulary: Vocabulary

    def numbered(self) -> DataFrame:
        """Return the rows with a content hash (``ticket``) and a unique row id (``serial``).

        Row ids distinguish duplicate rows, and are nondeterministic until the result is written.
        """
        return self.rows.withColumns(
            {
                "serial": monotonically_increasing_id(),
                "ticket": xxhash64("doc_id", "ids"),
            }
        )


def tokenize(
    docs_df: DataFrame, vocabulary: Vocabulary, end_id: int
) -> TokenizedDocuments:
    """Encode each row's full text and append ``end_id``; null or empty text gets only ``end_id``."""
    if not 0 <= end_id < vocabulary.size:
        raise ValueError(f"{end_id} is not an id of this vocabulary")
    ship_package(docs_df.sparkSession)
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(broadcast_vocab.value)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            lengths = np.diff(offsets) + 1
            ids_with_eos = to_binary_array(
                np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": lengths, "ids": ids_with_eos}
            )

    texts_df = docs_df.select(doc_id(), sanitize_utf8())
    return TokenizedDocuments(
        texts_df.mapInArrow(encode_partition, "doc_id long, n_tokens long, ids binary"),
        vocabulary,
    )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary, literal_specials: bool = False) -> "Encoder":
    """Return this process's encoder, whose word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary, literal_specials)


class Encoder:
    """A caching tokenizer wrapper that returns the same ids but only tokenizes uncached words.

    In common BPE vocabularies, no token spans a word and the whitespace, comma or period after it,
    so texts can be split there. If a tokenizer fails a probe of this assumption, whole texts are
    encoded instead. With ``literal_specials``, special token names are treated as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary, literal_specials: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        self._dtype = vocabulary.dtype
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._at_edge = np.zeros(vocabulary.size, bool)
        for token, token_id in self._tokenizer.get_vocab().items():
            self._at_edge[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(_WORD_START_MARKERS)
            )
        words = _pre_tokenize(pa.array(_PROBE_TEXTS))[0].to_pylist()
        self._by_word = np.array_equal(
            self._each(words)[0], self._each(_PROBE_TEXTS)[0]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if not self._by_word:
            ids, lengths = self._each(texts.to_pylist())
            return ids, lengths_to_offsets(lengths)
        words, text_offsets = _pre_tokenize(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._entries(encoded.dictionary)
        # Copying each word's ids as one binary value avoids a per-token index array.
        word_encodings = to_binary_array(self._ids, self._offsets).take(cache_indices)
        data, offsets = to_bytes_and_offsets(word_encodings.take(encoded.indices))
        return data.view(self._dtype), offsets[text_offsets] // self._dtype.itemsize

    def _entries(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        if self._words.nbytes + self._ids.nbytes + self._offsets.nbytes > _MEMO_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[word_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            unique_words.take(misses), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        for group, encode_func in (
            (misses[is_plain], self._together),
            (misses[~is_plain], self._each),
        ):
            cache_indices[group] = len(self._words) + np.arange(len(group))
            self._remember(unique_words.take(group), encode_func)
        return cache_indices

    def _remember(
        self, words: pa.Array, encode_func: Callable[[list[str]], _WordEncodings]
    ) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoded_batches = [
            encode_func(batch) for batch in _batch_words(word_list, _WORDS_PER_CALL)
        ]
        if encoded_batches:
            ids, lengths = map(np.concatenate, zip(*encoded_batches))
            self._words = pa.chunked_array([*self._words.chunks, words])
            self._offsets = np.append(
                self._offsets, len(self._ids) + np.cumsum(lengths)
            )
            self._ids = np.append(self._ids, ids)
            if self._words.num_chunks > _MEMO_CHUNKS:
                self._words = pa.chunked_array([self._words.combine_chunks()])

    def _together(self, words: list[str]) -> _WordEncodings:
        """Like :meth:`_each`, but concatenate plain words and split the ids at boundary tokens."""
        ids, _ = self._each(
            ["".join(batch) for batch in _batch_words(words, _WORDS_PER_TEXT)]
        )
        bounds = np.flatnonzero(self._at_edge[ids])
        lengths = (
            np.diff(bounds, prepend=-1)
            if self._suffix
            else np.diff(bounds, append=len(ids))
        )
        if len(lengths) != len(words) or lengths.sum() != len(ids):
            return self._each(words)
        return ids, lengths

    def _each(self, texts: list[str]) -> _WordEncodings:
        """Encode texts separately, returning the concatenated ids and each text's token count."""
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return (
            np.fromiter(chain.from_iterable(ids), self._dtype, lengths.sum()),
            lengths,
        )

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids = np.empty(0, self._dtype)
        self._offsets = np.zeros(1, np.int64)


def _batch_words(words: list[str], size: int) -> Iterator[list[str]]:
    return (words[start : start + size] for start in range(0, len(words), size))


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and the text offsets, measured in words.

    Splits before a space or line feed that follows a visible character, and before a comma or
    period that follows a-z.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # All non-ASCII whitespace has one of these lead bytes. Skipping a split is always safe.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, bounds).view(pa.string()), np.searchsorted(
        bounds, offsets
    )
