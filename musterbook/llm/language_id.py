"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text and its suffix automaton. A document is parsed greedily into the
longest phrases that occur in the reference. The number of phrases, times the bits needed to encode
a position in that reference, estimates the cross-entropy; the language with the lowest is predicted.

Texts are lowercased and read as UTF-8 bytes. Every byte of a document is parsed, in vectorized
chunks (lanes) of ``LANE_BYTES``; phrases do not cross chunk boundaries. Documents are not shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    octet_length,
    xxhash64,
)

from musterbook.llm.arrays import (
    to_bytes_and_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_batches,
    sum_by_group,
)
from musterbook.llm.columns import sanitize_utf8, with_row_struct
from musterbook.llm.workspace import ship_package, stage

UNDETERMINED = "und"
REFERENCE_BYTES = 1 << 16
SAMPLE_ROWS = 1000
MAX_LANGUAGES = 256
LANE_BYTES = 512
_LANES_PER_BATCH = 8192
_SLICE_BYTES = 8 << 20
_MIN_REFERENCE_TEXTS = 32
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
# Pads a document's last chunk. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """The transitions of a suffix automaton, which matches every substring of a reference text."""

    reference_bytes: int
    origins: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton online, in linear time (Blumer et al., 1985)."""
        edges: list[dict[int, int]] = [{}]
        suffix_links, lengths, last = [-1], [0], 0
        for byte in reference:
            state, last = last, len(edges)
            edges.append({})
            lengths.append(lengths[state] + 1)
            suffix_links.append(0)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = next_state = edges[state][byte]
            if lengths[next_state] > lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[next_state]))
                lengths.append(lengths[state] + 1)
                suffix_links.append(suffix_links[next_state])
                suffix_links[next_state] = suffix_links[last] = clone
                while state >= 0 and edges[state][byte] == next_state:
                    edges[state][byte] = clone
                    state = suffix_links[state]
        triples = [
            (origin, *edge)
            for origin, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        origins, labels, targets = np.array(triples, np.int32).reshape(-1, 3).T
        return cls(
            len(reference), origins.copy(), labels.astype(np.uint8), targets.copy()
        )

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each row of bytes."""
        byte_to_column, transitions = self._moves()
        phrase_counts = np.ones(len(chunks), np.int32)
        for start in range(0, len(chunks), _LANES_PER_BATCH):
            batch_counts = phrase_counts[start : start + _LANES_PER_BATCH]
            state = np.zeros(len(batch_counts), np.int32)
            for input_bytes in np.ascontiguousarray(
                chunks[start : start + _LANES_PER_BATCH].T
            ):
                entries = transitions.take(state + byte_to_column.take(input_bytes))
                batch_counts += entries & 1
                state = entries >> 1
        return phrase_counts

    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column lookup and the flattened transition table.

        Each entry is twice the next state's row offset, plus 1 if it starts a new phrase.
        """
        alphabet = np.unique(self.labels)
        width = len(alphabet) + 2
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[alphabet] = np.arange(2, width)
        byte_to_column[_PAD_BYTE] = 1
        # A byte missing from the reference is its own phrase and leads to a state with no edges.
        dead_state = self.targets.max(initial=0) + 1
        is_root_edge = self.origins == 0
        restart_row = np.full(width, 2 * width * dead_state, np.int32)
        restart_row[byte_to_column[self.labels[is_root_edge]]] = (
            2 * width * self.targets[is_root_edge]
        )
        transitions = np.tile(restart_row + 1, (dead_state + 1, 1))
        transitions[0] = restart_row
        transitions[self.origins, byte_to_column[self.labels]] = (
            2 * width * self.targets
        )
        transitions[:, 1] = 0
        return byte_to_column, transitions.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, using at most 27 bytes per byte of reference text."""

    automata: dict[str, SuffixAutomaton]

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        reference_bytes: int = REFERENCE_BYTES,
        sample_rows: int = SAMPLE_ROWS,
        max_languages: int = MAX_LANGUAGES,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with no label or no letters.

        A language's reference is a sample of at most ``sample_rows`` distinct texts and
        ``reference_bytes`` bytes. Sampling uses a hash of the text, so it does not depend on row
        order or partitioning. Texts that would fill much of the reference are sampled last. Raises
        ``ValueError`` for more than ``max_languages`` labels, which bounds the data that is
        collected and broadcast.
        """
        valid_docs = labeled_docs.select(
            col("lang").cast("string"), sanitize_utf8()
        ).filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
        # Pick the lowest sort key (``ticket``) per hash bucket, so no language or text is a hot key.
        size_threshold = reference_bytes // _MIN_REFERENCE_TEXTS
        size_expr = f"CAST(greatest(octet_length(text), {size_threshold}) AS long)"
        candidates = valid_docs.withColumn("digest", xxhash64("text")).selectExpr(
            "lang",
            f"pmod(digest, {sample_rows}) AS cell",
            f"shiftleft({size_expr}, 32) + shiftrightunsigned(digest, 32) AS ticket",
            f"left(text, {reference_bytes}) AS text",
        )
        sample_keys = stage(
            candidates.groupBy("lang", "cell").agg(F.min("ticket").alias("ticket"))
        )
        if sample_keys.select("lang").distinct().count() > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")

        preceding_rows = (
            Window.partitionBy("lang")
            .orderBy("ticket", "cell")
            .rowsBetween(-sample_rows, -1)
        )
        references = (
            candidates.join(broadcast(sample_keys), sample_keys.columns)
            .groupBy(sample_keys.columns)
            .agg(F.min("text").alias("text"))
            .withColumn("filled", F.sum(octet_length("text")).over(preceding_rows))
            .filter(f"coalesce(filled, 0) < {reference_bytes}")
            .groupBy("lang")
            .agg(expr(r"listagg(text, '\n') WITHIN GROUP (ORDER BY ticket, cell)"))
            .collect()
        )
        return cls(
            {
                lang: SuffixAutomaton.of(
                    pc.utf8_lower(text).as_py().encode()[:reference_bytes]
                )
                for lang, text in sorted(references)
            }
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score, bits_per_byte`` for each input row.

        ``score`` is the predicted language's softmax probability, from 0 to 1, where each extra
        phrase makes a language ``e`` times less likely. Ties go to the first language by name. If
        the text is null or has no letters, or the model has no languages, the prediction is ``und``
        with score 0 and null ``bits_per_byte``.
        """
        predictions = docs.select(
            "doc_id", self._prediction(docs.sparkSession).alias("found")
        )
        return predictions.select("doc_id", "found.*")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents whose language is identified with at least ``min_score``, keeping all columns."""
        return (
            with_row_struct(docs)
            .withColumn("found", self._prediction(docs.sparkSession))
            .filter(
                f"found.lang_pred != '{UNDETERMINED}' AND found.score >= {min_score}"
            )
            .select("row.*")
        )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text in a batch."""
        languages = np.array([*self.automata, UNDETERMINED])
        is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_classifiable = is_classifiable & bool(self.automata)
        best = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        entropy = np.zeros(len(texts))
        if is_classifiable.any():
            bits, sizes = self._cross_entropy(texts)
            min_bits = bits.min(axis=0)
            bits_per_phrase = max(map(_compute_pointer_bits, self.automata.values()))
            best = np.where(is_classifiable, bits.argmin(axis=0), -1)
            score = is_classifiable / np.exp((min_bits - bits) / bits_per_phrase).sum(
                axis=0
            )
            entropy = min_bits / np.maximum(sizes, 1)
        return pa.StructArray.from_arrays(
            [
                pa.array(languages[best], pa.string()),
                pa.array(score),
                pa.array(entropy, mask=~is_classifiable),
            ],
            ["lang_pred", "score", "bits_per_byte"],
        )

    def _cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoding cost in bits per language and text, and each text's size in bytes."""
        data, offsets = to_bytes_and_offsets(pc.utf8_lower(texts))
        sizes = np.diff(offsets)
        chunk_counts = -(-sizes // LANE_BYTES)
        text_ids = lengths_to_segment_ids(chunk_counts)
        starts = offsets[text_ids] + concat_ranges(0, chunk_counts) * LANE_BYTES
        padded = np.append(data, np.zeros(LANE_BYTES, np.uint8))
        chunks = np.lib.stride_tricks.sliding_window_view(padded, LANE_BYTES)[starts]
        chunks[np.arange(LANE_BYTES) >= (offsets[text_ids + 1] - starts)[:, None]] = (
            _PAD_BYTE
        )
        bits = [
            sum_by_group(text_ids, automaton.count_phrases(chunks), len(texts))
            * _compute_pointer_bits(automaton)
            for automaton in self.automata.values()
        ]
        return np.array(bits), sizes

    def _prediction(self, spark: SparkSession) -> Column:
        ship_package(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
            )
            return pa.concat_arrays(
                [broadcast_model.value.classify(batch["text"]) for batch in batches]
            )

        return identify_language(sanitize_utf8())


def _compute_pointer_bits(automaton: SuffixAutomaton) -> float:
    """Return the bits needed to encode a phrase as a reference position or one of 256 literal bytes."""
    return math.log2(automaton.reference_bytes + 256)
