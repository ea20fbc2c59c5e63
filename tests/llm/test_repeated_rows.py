"""Test that identical rows (same id and text), a third of a synthetic corpus, cause no task skew."""

from collections import Counter

import pyarrow as pa
import pytest

from musterbook.llm.decontamination import find_contamination
from musterbook.llm.packing import pack
from musterbook.llm.substring_dedup import remove_duplicate_substrings
from musterbook.llm.text_blocks import TextBlocks
from musterbook.llm.token_store import TokenStore
from musterbook.llm.tokenizing import Vocabulary, tokenize
from tests.compare import values
from tests.llm.corpora import row_multiset, documents, random_text, table

COPIES = 300
REPEATED = random_text(0, 20)


@pytest.fixture(scope="module")
def docs(spark):
    distinct_rows = [(n, random_text(n, 20)) for n in range(2 * COPIES)]
    return documents(spark, [*distinct_rows, *[(None, REPEATED)] * COPIES])


@pytest.fixture(scope="module")
def tokenized(docs):
    return tokenize(docs, Vocabulary.load("byte_bpe_50k.json"), end_id=2)


def test_block_sizes_are_bounded(docs):
    sizes_df = TextBlocks.of(docs, block_bytes=8000).visit(
        lambda block: pa.table({"rows": [len(block.texts)]}), "rows long"
    )
    row_counts = [count for count, in values(sizes_df)]
    assert sum(row_counts) == 3 * COPIES
    assert max(row_counts) < COPIES / 3


def test_removes_duplicate_substrings_across_blocks(docs):
    modified_df = remove_duplicate_substrings(docs, block_bytes=8000).filter(
        "size(removed) > 0"
    )
    assert row_multiset(modified_df, "doc_id", "text") == {(None, ""): COPIES}


def test_stream_sizes_are_bounded(tokenized):
    pieces_df = pack(tokenized, window=256, stream_documents=50, min_cut=None)
    stream_sizes = Counter(
        sequence_id >> 32 for sequence_id, in values(pieces_df, "sequence_id")
    )
    assert stream_sizes.total() == 3 * COPIES
    assert max(stream_sizes.values()) < COPIES / 3


def test_shard_sizes_are_bounded_and_offsets_are_contiguous(spark, tokenized, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(tokenized)
    blocks_df = spark.read.parquet(f"{store.path}/blocks").selectExpr(
        "shard", "size(doc_ids) AS n"
    )
    assert max(n for _, n in values(blocks_df.groupBy("shard").sum("n"))) < COPIES / 2

    starts, lengths = zip(*sorted(values(store.read(), "start", "n_tokens")))
    assert list(starts) == [sum(lengths[:i]) for i in range(3 * COPIES)]


def test_every_duplicate_is_reported_as_contaminated(spark, docs):
    benchmark_df = table(spark, [(1, REPEATED)], item_id="int64", text="string")
    contaminated_df = find_contamination(docs, benchmark_df).filter("contaminated")
    assert row_multiset(contaminated_df, "doc_id", "n_hit") == {
        (0, 20): 1,
        (None, 20): COPIES,
    }
