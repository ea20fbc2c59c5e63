"""Test benchmark decontamination against a brute-force n-gram search. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array_join, expr, lit, split

from musterbook.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.compare import get_physical_plan, values
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    table,
)


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index.setdefault(words[start : start + 10], set()).add(
                str(item_id or "")
            )
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_items = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_items |= item_ids
        yield doc_id, len(words), len(hit_positions), ",".join(
            sorted(matched_items)
        ), bool(hit_positions)


def benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string")


def run_decontamination(spark, rows, items, **options):
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    return row_multiset(
        result_df.drop("hits").withColumn("items", array_join("items", ","))
    )


@pytest.mark.parametrize("options", [{}, {"gram": 2, "broadcast_bytes": 0}])
def test_matches_brute_force_for_small_alphabets_and_varied_item_lengths(
    spark, options
):
    rng = random.Random(1)
    items = [
        (n, " ".join(rng.choices("ab" if n > 3 else "abcd", k=n))) for n in range(1, 25)
    ]
    items += [(30, "a " * 30), (31, "a b " * 8)]
    rows = [
        (n, " ".join(rng.choices("aaabbbc", k=rng.randrange(80)))) for n in range(120)
    ]
    rows += [(200, "a " * 100), (201, "b a " * 50), *items]
    assert run_decontamination(spark, rows, items, **options) == Counter(
        brute_force(rows, items)
    )


def test_detects_injected_passages_and_handles_edge_cases(spark):
    passage = random_text(1, 30).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:])),
        (9, random_text(2, 12)),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (None, random_text(900, 40)),
        (7, random_text(904, 60_000)[-200:]),
        (8, "Rare Ünique"),
    ]
    rows = [
        *edge_case_documents(),
        (
            1,
            f"{random_text(3, 20)} {', '.join(passage[4:14]).replace('a', 'A')} {random_text(4, 20)}",
        ),
        (2, " ".join(passage[:9])),
        (3, "RARE-Ünique rare ünique"),
    ]
    expected = Counter(brute_force(rows, items))
    assert {(1, 50, 10, "10", True), (2, 9, 0, "", False), (3, 4, 2, "8", True)} < set(
        expected
    )
    assert run_decontamination(spark, rows, items) == expected

    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df, "doc_id") == Counter(
        row[:1] for row in expected.elements() if not row[-1]
    )


def test_winnowing_density_is_about_two_over_span_plus_one(spark):
    words_df = spark.range(1).select(
        split(lit(random_text(5, 7000)), " ").alias("words")
    )
    scheme = expr("array(named_struct('k', 5, 'span', 6))")
    assert winnow(words_df, scheme).count() == pytest.approx(2000, rel=0.05)


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert values(result_df) == [(1, 2, 0, [], [], False)]
    assert not re.search(
        "Python|InArrow|Pandas|NestedLoop", get_physical_plan(result_df)
    )
    assert not run_decontamination(spark, [], [(1, "two words")])
