"""Test exact deduplication against counts computed in plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from musterbook.llm import exact_dedup
from musterbook.llm.exact_dedup import (
    drop_duplicates,
    mark_duplicates,
    build_misra_gries_summary,
)
from tests.compare import get_physical_plan, values
from tests.llm.corpora import row_multiset, documents, edge_case_documents, random_text

HOT_KEY_ROWS = [(n, "a third of all rows") for n in [*range(100, 160), 159]]
ROWS = [
    *edge_case_documents(),
    *HOT_KEY_ROWS,
    *((n, random_text(n % 40, 5)) for n in range(100)),
    (200, "A THIRD"),
]


@pytest.mark.parametrize("counters", [4, 1000])
def test_keeps_largest_id_per_text(spark, counters):
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda x: (x is not None, x or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), not rank, digest)
            for rank, member_id in enumerate(ids)
        )

    docs = documents(spark, ROWS)
    marked_df = mark_duplicates(docs, counters)
    deduped_df = drop_duplicates(docs, counters)
    assert row_multiset(marked_df) == expected
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "digest") == Counter(
        (ids[0], "mine") for ids in ids_by_text.values()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(marked_df))
    assert "BroadcastHashJoin" in get_physical_plan(marked_df)


def test_merged_summaries_stay_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_MERGE_WIDTH", 3)
    rng, counters = random.Random(0), 9
    rows = [(rng.randrange(8), int(rng.paretovariate(0.6))) for _ in range(3000)]
    digests_df = spark.createDataFrame(rows, "part int, digest long")
    summary = dict(values(build_misra_gries_summary(digests_df, 8, counters)))
    assert 0 < len(summary) <= counters
    for digest, count in Counter(digest for _, digest in rows).items():
        assert count - len(rows) / (counters + 1) <= summary.get(digest, 0) <= count


def test_empty_table(spark):
    assert mark_duplicates(documents(spark, [])).isEmpty()
