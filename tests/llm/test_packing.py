"""Test the sum-of-squares packing rule and the assembly of packed pieces into sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterbook.llm.packing import SumOfSquaresPacker, assemble_sequences, pack
from musterbook.llm.tokenizing import Vocabulary, tokenize
from musterbook.llm.workspace import stage
from tests.compare import records
from tests.llm.corpora import row_multiset, documents, edge_case_documents, random_text

LENGTHS = st.lists(st.integers(1, 30), max_size=60)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json")


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_the_sum_of_squares(lengths):
    def compute_cost(levels):
        return sum(n * n for level, n in Counter(levels).items() if 0 < level < 12)

    packer = SumOfSquaresPacker(12)
    for doc, length in enumerate(lengths):
        fill_levels = [*(window.level for window in packer.windows), 0]
        candidates = (
            [*fill_levels[:i], level + length, *fill_levels[i + 1 :]]
            for i, level in enumerate(fill_levels)
            if level + length <= 12
        )
        packer.add_document(doc, length)
        assert compute_cost(window.level for window in packer.windows) == min(
            map(compute_cost, candidates)
        )


@given(LENGTHS, st.sampled_from([None, 1, 3]))
def test_finish_preserves_all_tokens(lengths, min_cut):
    packer = SumOfSquaresPacker(12)
    for doc_and_length in enumerate(lengths):
        packer.add_document(*doc_and_length)
    windows = packer.finish(min_cut)
    pieces = [piece for window in windows for piece in window.pieces]
    packed_tokens = sorted(
        (doc, start + n) for doc, start, length in pieces for n in range(length)
    )
    assert packed_tokens == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    assert all(sum(piece.length for piece in window.pieces) <= 12 for window in windows)
    assert min_cut != 1 or len(windows) == -(-sum(lengths) // 12)


def test_sequences_contain_every_token_exactly_once(spark, vocabulary):
    rows = [*edge_case_documents(), *((n, random_text(n, n % 90)) for n in range(400))]
    docs = documents(spark, rows)
    pieces_df = stage(
        pack(tokenize(docs, vocabulary, end_id=1), window=256, stream_documents=150)
    )
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(pieces_df, pad_id=7, window=256))
    }

    packed_tokens = Counter()
    fill_levels = defaultdict(int)
    for piece in records(pieces_df.orderBy("offset")):
        assert piece["offset"] == fill_levels[piece["sequence_id"]]
        fill_levels[piece["sequence_id"]] += piece["length"]
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ]
        indexed_tokens = enumerate(ids[: piece["length"]].tolist(), piece["start"])
        packed_tokens.update(
            (piece["doc_id"], piece["doc_tokens"], *entry) for entry in indexed_tokens
        )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (n, len(ids), *entry) for n, ids in encoded for entry in enumerate(ids)
    )
    for sequence_id, level in fill_levels.items():
        assert sequences[sequence_id]["ids"][4 * level :] == b"\x07\0\0\0" * (
            256 - level
        )
    assert sum(fill_levels.values()) > 0.99 * 256 * len(fill_levels)

    repacked_df = pack(
        tokenize(docs.repartition(5), vocabulary, 1), window=256, stream_documents=150
    )
    assert row_multiset(repacked_df) == row_multiset(pieces_df)


def test_empty_table(spark, vocabulary):
    assert pack(tokenize(documents(spark, []), vocabulary, end_id=1)).isEmpty()
