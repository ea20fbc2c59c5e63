"""Exact round-trip tests for tokenization, the entropy coder and the token store."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterbook.llm import tokenizing
from musterbook.llm.rans import CorruptBlockError, FrequencyTable
from musterbook.llm.token_store import TokenStore
from musterbook.llm.tokenizing import Encoder, Vocabulary, tokenize
from tests.compare import values
from tests.llm.corpora import documents, edge_case_documents, random_text

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\u0301aBÉΣİĠ語1.,~'",
    *("  ", "'s", " ~", " word", "\nLine", "</w>", "<|endoftext|>"),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    vocabulary = Vocabulary.load(request.param)
    return Encoder(vocabulary), Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_cached_word_encoding_matches_full_text_encoding(both_encoders, texts):
    assert_same_ids(*both_encoders, texts)


def test_word_split_by_lowercasing_does_not_misalign_adjacent_words(both_encoders):
    assert_same_ids(
        *both_encoders, ["x before İstanbul Ġgantija after", "x after before"]
    )


def test_cache_preserves_order_across_many_small_appends(both_encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_CHUNKS", 2)
    for seed in range(10, 15):
        assert_same_ids(
            *both_encoders,
            [random_text(seed, 40), random_text(10, 40), f"no. {seed}, stop."],
        )


def test_cache_resets_when_full(both_encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 100)
    for seed in range(3):
        assert_same_ids(*both_encoders, [random_text(seed, 600), random_text(0, 50)])


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.pre_tokenizer.add_prefix_space = True
    encoder = Encoder(Vocabulary(tokenizer.to_str(), vocabulary.size))
    assert_same_ids(encoder, tokenizer, ["one\ntwo three", ""])


@given(st.lists(st.integers(0, 70_000), max_size=60), st.integers(1, 9), st.data())
def test_decodes_arbitrary_range_from_checkpoint(symbols, segment_steps, data):
    symbols = np.array(symbols, np.uint32)
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=1))
    block = table.encode(symbols, segment_steps)
    start, end = (data.draw(st.integers(0, len(symbols))) for _ in range(2))
    assert table.decode(block).tolist() == symbols.tolist()
    assert table.decode(block, start, end).tolist() == symbols[start:end].tolist()


def test_block_size_is_near_entropy_and_corruption_is_isolated():
    symbols = np.minimum(np.random.default_rng(0).zipf(1.2, 200_001), 50_000)
    counts = np.bincount(symbols)
    table = FrequencyTable.from_counts(counts)
    block = table.encode(symbols)
    assert len(block) < 1.03 * -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert np.array_equal(table.decode(block), symbols)

    # Flip one bit to simulate corruption.
    flipped = block[:-20_000] + bytes([block[-20_000] ^ 1]) + block[-19_999:]
    assert np.array_equal(table.decode(flipped, 0, 1000), symbols[:1000])
    for corrupt_block in (flipped, block[:-400], block[:10], b"x" + block[1:]):
        with pytest.raises(CorruptBlockError):
            table.decode(corrupt_block)


def test_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        FrequencyTable.from_counts(np.array([1, 0])).encode(np.array([1]))


def reference_xxhash64(doc_id, ids):
    """Reproduce Spark's ``xxhash64(doc_id, ids)``: each non-null value's hash seeds the next."""
    seed = (
        42 if doc_id is None else xxhash.xxh64_intdigest(np.int64(doc_id).tobytes(), 42)
    )
    return int.from_bytes(
        xxhash.xxh64_digest(ids.astype("<u2").tobytes(), seed), "big", signed=True
    )


def test_store_round_trip(spark, vocabulary, tmp_path):
    rows = [
        *edge_case_documents(),
        *((n * 7 % 101, random_text(n, n)) for n in range(101)),
    ]
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        tokenize(documents(spark, rows), vocabulary, end_id=2), block_tokens=1000
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 2]))
        for doc_id, text in rows
    ]
    encoded.sort(
        key=lambda doc: (doc[0] is not None, doc[0] or 0, reference_xxhash64(*doc))
    )
    expected, start = [], 0
    for doc_id, ids in encoded:
        expected.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
        start += len(ids)
    assert values(store.read().orderBy("start")) == expected
    assert values(store.read((40, 45)).orderBy("start")) == expected[43:49]

    files = sorted((tmp_path / "store" / "blocks").glob("*.parquet"))
    doc_ids_by_block = [
        doc_ids
        for file in files
        for doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(doc_ids_by_block) > len(files) > 1
    assert sum(doc_ids_by_block, []) == [doc_id for doc_id, _ in encoded]


def test_empty_store_is_readable_and_rejects_overwrite(spark, vocabulary, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    empty_df = tokenize(documents(spark, []), vocabulary, end_id=2)
    store.write(empty_df)
    assert store.read().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        store.write(empty_df)
