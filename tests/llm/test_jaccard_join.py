"""Test the Jaccard similarity join against an all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook.llm.jaccard_join import JaccardJoin
from musterbook.llm.shingle_sets import TokenSet, compute_overlap_upper_bound
from tests.llm.corpora import (
    ascii_words,
    row_multiset,
    documents,
    id_sort_key,
    edge_case_documents,
    random_text,
)

SETS = st.sets(st.integers(0, 14), min_size=1)


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), rng.randrange(3))
    return " ".join(words)


def brute_force(rows, threshold, ngram):
    """Return the expected component rows, edges between distinct sets and representative ids."""
    rows = sorted(rows, key=lambda row: id_sort_key(row[0]))
    ids, sets = [doc_id for doc_id, _ in rows], []
    for words in (ascii_words(text) for _, text in rows):
        starts = range(max(1, len(words) - ngram + 1) if words else 0)
        sets.append({tuple(words[start : start + ngram]) for start in starts})
    first_index = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    labels, edges = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
            if (first_index[a], first_index[b]) == (a, b):
                edges[ids[a], ids[b], overlap] += 1
    members = (
        (ids[i], len(sets[i]), ids[label], ids[first_index[i]], labels.count(label))
        for i, label in enumerate(labels)
    )
    return Counter(members), edges, Counter((ids[label],) for label in set(labels))


@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_filters_have_no_false_negatives(left, right, threshold):
    a, b = (TokenSet(len(tokens), np.array(sorted(tokens))) for tokens in (left, right))
    overlap = len(left & right)
    assert (
        overlap
        <= compute_overlap_upper_bound(a.tokens, b.tokens, 2)
        <= min(a.size, b.size)
    )
    is_similar = overlap >= threshold * len(left | right)
    assert a.overlap_if_similar(b, threshold) == (overlap if is_similar else 0)


def test_matches_brute_force_for_near_duplicates_chains_and_edge_cases(spark):
    rng = random.Random(0)
    texts = [random_text(1, 100)]
    for _ in range(8):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        apply_random_edits(random_text(2, 70), rng, rng.randrange(4)) for _ in range(50)
    ]
    texts += [f"{random_text(3, 30)} {random_text(n, 30)}" for n in range(10, 30)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g x y",
        "One  TWO",
        "one two",
        "one",
    ]
    rng.shuffle(texts)
    rows = [*edge_case_documents(), *enumerate(texts)]
    members, edges, representatives = brute_force(rows, 0.75, 5)

    docs = documents(spark, rows)
    join = JaccardJoin(docs, block_bytes=50_000)
    assert row_multiset(join.components()) == members
    assert row_multiset(join.links(), "set_id", "other_set_id", "overlap") == edges
    deduped_df = join.one_per_component()
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id") == representatives


def test_frequent_ngrams_with_split_posting_lists(spark, split_groups):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randrange(1, 14)))) for n in range(150)
    ]
    members, edges, _ = brute_force(rows, 0.5, 2)
    join = JaccardJoin(documents(spark, rows), threshold=0.5, ngram=2, lane_sets=4)
    assert len(edges) > 30
    assert row_multiset(join.components()) == members
    assert row_multiset(join.links(), "set_id", "other_set_id", "overlap") == edges


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    verified_pairs = []
    original_verify = JaccardJoin._verified

    def record_and_verify(join, pairs):
        verified_pairs.extend(map(frozenset, pairs.collect()))
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", record_and_verify)
    rng = random.Random(2)
    rows = [(n, apply_random_edits(random_text(4, 120), rng, 1)) for n in range(1500)]
    components_df = JaccardJoin(documents(spark, rows)).components()
    assert row_multiset(components_df, "component_id") == {(0,): len(rows)}
    assert len(set(verified_pairs)) == len(verified_pairs) < 10 * len(rows)


def test_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().isEmpty() and join.links().isEmpty()


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(documents(spark, []), threshold=0)
