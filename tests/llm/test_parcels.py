"""Test packed shuffles and table staging."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra import numpy as numpy_st

from musterbook.llm import arrays, parcels
from musterbook.llm.text_blocks import TextBlocks, get_corpus_counts
from musterbook.llm.workspace import Workspace
from musterbook.sources import files
from tests.compare import get_physical_plan
from tests.llm.corpora import ascii_words, documents, random_text

DTYPES = st.sampled_from(["i8", "u8", "i4", "u1", "f4", "?"])


@given(numpy_st.arrays(DTYPES, numpy_st.array_shapes(max_dims=2, min_side=0)))
def test_packing_round_trip(array):
    unpacked = parcels.unpack(parcels.pack({"first": array, "second": array[::-1]}))
    assert unpacked["first"].dtype == array.dtype
    np.testing.assert_array_equal(unpacked["second"], array[::-1])


@given(
    st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aBÉ", max_size=12), min_size=1, max_size=6)
)
def test_splits_words_on_ascii_whitespace(texts):
    hashes, word_indices, lengths = arrays.split_words(
        pa.array(["skipped", *texts])[1:]
    )
    expected = [ascii_words(text) for text in texts]
    assert lengths.tolist() == list(map(len, expected))
    flattened_words = pa.array(sum(expected, []), pa.binary())
    assert (
        hashes[word_indices].tolist() == arrays.hash_strings(flattened_words).tolist()
    )


@given(st.lists(st.text("\x00ab", max_size=26)))
def test_only_equal_strings_share_a_hash(strings):
    hashes = arrays.hash_strings(pa.array(strings, pa.string())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(strings, hashes)))


@pytest.mark.parametrize("fan_out", [512, 3])
def test_every_block_receives_corpus_counts_regardless_of_fan_out(
    spark, monkeypatch, tmp_path, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rows = [(n, random_text(n, 20, "abc")) for n in range(100)]
    documents(spark, rows).write.parquet(path := str(tmp_path / "docs"))
    blocks = TextBlocks.of(spark.read.parquet(path), block_bytes=1000)

    def hash_words(block):
        hashes, word_indices, _ = arrays.split_words(block.texts)
        return hashes[word_indices]

    def sum_word_counts(block, responses):
        counts = get_corpus_counts(hash_words(block), responses).reshape(-1, 20)
        return pa.table({"doc_id": block.doc_ids, "total": counts.sum(axis=1)})

    totals_df = blocks.visit(
        sum_word_counts, "doc_id long, total long", blocks.count_keys(hash_words)
    )
    counts = Counter(word for _, text in rows for word in text.split())
    assert dict(totals_df.collect()) == {
        n: sum(map(counts.get, text.split())) for n, text in rows
    }
    assert "ReusedExchange" in get_physical_plan(totals_df)
    assert len(blocks.shards.send(0, np.arange(blocks.shards.count))) <= fan_out


def test_workspace_deletes_staged_files_on_exit(spark):
    with Workspace(spark) as workspace:
        staged_df = workspace.stage(spark.range(3))
        staged_file = staged_df.inputFiles()[0]
        assert staged_df.count() == 3
    assert not files.exists(spark, staged_file)
