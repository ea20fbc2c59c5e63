"""Test Pitman-Yor scoring, and sampling against a reference Gibbs sampler. Texts are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from musterbook.llm import queries
from musterbook.llm.language_model import PitmanYorModel, SamplingConfig
from musterbook.llm.restaurants import PitmanYor
from tests.compare import records, values
from tests.llm.corpora import (
    ascii_words,
    documents,
    id_sort_key,
    edge_case_documents,
    random_text,
)

SHORT_RUN = SamplingConfig(burn_in=1, samples=2)


def test_table_counts_match_sequential_gibbs_sampler():
    prior = PitmanYor(0.6, 2.0)
    customers = np.array([12, 5, 1])
    base_probs = np.array([0.5, 0.1, 0.4])
    rng = random.Random(0)
    seating = [[int(n)] for n in customers]
    sequential_samples = []
    for _ in range(4000):
        for dish, tables in enumerate(seating):
            for _ in range(customers[dish]):
                tables[rng.choices(range(len(tables)), tables)[0]] -= 1
                tables[:] = filter(None, tables)
                new_table_weight = (
                    prior.strength + prior.discount * sum(map(len, seating))
                ) * base_probs[dish]
                table_weights = [
                    *(size - prior.discount for size in tables),
                    new_table_weight,
                ]
                tables.append(0)
                tables[rng.choices(range(len(table_weights)), table_weights)[0]] += 1
                tables[:] = filter(None, tables)
        sequential_samples.append(list(map(len, seating)))

    rng = np.random.default_rng(0)
    blocked_samples = [np.ones(3, int)]
    for _ in range(1500):
        weights = prior.draw_openness(blocked_samples[-1].sum(), rng) * base_probs
        blocked_samples.append(prior.draw_tables(customers, weights, rng))
    assert np.mean(blocked_samples, axis=0) == pytest.approx(
        np.mean(sequential_samples, axis=0), rel=0.05
    )
    assert np.std(blocked_samples, axis=0) == pytest.approx(
        np.std(sequential_samples, axis=0), rel=0.1
    )


@pytest.mark.parametrize("weight", [0.01, 3, 100, 5000])
def test_large_count_approximation_matches_exact_sampling_at_cutoff(weight):
    prior = PitmanYor(0.8, 1.0)
    rng = np.random.default_rng(0)
    exact, approximate = (
        prior.draw_tables(np.full(4000, customers), np.full(4000, weight), rng)
        for customers in (1024, 1025)
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.02)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.05)


def test_counts_and_base_scores_for_edge_cases(spark):
    training_rows = [
        *edge_case_documents(),
        *((n, random_text(n, 40, "abcD")) for n in range(60)),
    ]
    rows = [
        *training_rows,
        (70, "never seen before"),
        (71, random_text(71, 40, "abcd")),
    ]
    model = PitmanYorModel.fit(
        documents(spark, training_rows), SHORT_RUN, block_bytes=40_000
    )
    scored_rows = records(model.score(documents(spark, rows), block_bytes=90_000))

    counts = Counter(
        word for _, text in training_rows for word in [*ascii_words(text), None]
    )
    assert (model.totals.tokens, model.totals.types) == (counts.total(), len(counts))
    expected = []
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[word] for word in [*ascii_words(text), None]]
        base_score = sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        expected.append(
            (
                id_sort_key(doc_id),
                len(token_counts),
                np.count_nonzero(token_counts),
                base_score,
            )
        )
    actual = [
        (id_sort_key(row["doc_id"]), row["n_tokens"], row["n_known"], row["base_score"])
        for row in scored_rows
    ]
    assert sorted(actual) == [
        (*row[:3], pytest.approx(row[3])) for row in sorted(expected)
    ]
    assert all(
        -math.inf < row["score"] < 0 and row["perplexity"] > 1 for row in scored_rows
    )


def test_next_word_probabilities_sum_to_one(spark):
    rng, words = random.Random(0), list("abcde")
    training_rows = [
        (n, " ".join(rng.choices(words, [9, 5, 3, 1, 1], k=n % 9))) for n in range(200)
    ]
    model = PitmanYorModel.fit(
        documents(spark, training_rows), SHORT_RUN, block_bytes=1500
    )

    # After an unknown word the model backs off to unigrams, which lets each factor be isolated.
    next_words = [*words, "?"]
    texts = [f"? {a} {b} ?" for a in next_words for b in next_words] + [
        f"? {a} ?" for a in next_words
    ]
    texts += [f"? {a}" for a in next_words] + ["?"]
    scores = dict(
        values(model.score(documents(spark, list(enumerate(texts)))), "doc_id", "score")
    )
    probs = {text: 10 ** scores[n] for n, text in enumerate(texts)}
    coefficients = [
        [probs[f"? {a} {b} ?"] / probs[f"? {b} ?"] - (a == b) for b in next_words]
        for a in next_words
    ]
    prefix_probs = np.linalg.solve(coefficients, [-probs[f"? {a}"] for a in next_words])
    unknown_prob = probs["? ?"] / probs["?"]
    assert prefix_probs.sum() + probs["?"] == pytest.approx(
        prefix_probs[-1] / unknown_prob
    )


def test_singleton_bigram_scores_match_hand_computed_values(spark):
    prior = PitmanYor(0.5, 1.0)
    model = PitmanYorModel.fit(
        documents(spark, [(1, "a b")]), SamplingConfig(prior, prior, 1, 1)
    )
    known_prob = (0.5 + 2.5 / 4) / 4
    unknown_prob = 2.5 / 4 / 4
    expected = {
        1: (0.25 + 0.75 * known_prob) ** 3,
        2: 0.75 * known_prob * 0.75 * unknown_prob * known_prob,
    }
    scored_rows = values(
        model.score(documents(spark, [(1, "A  b"), (2, "b x")])), "doc_id", "score"
    )
    assert {doc_id: 10**score for doc_id, score in scored_rows} == pytest.approx(
        expected
    )


def test_empty_tables(spark):
    model = PitmanYorModel.fit(
        documents(spark, []), SamplingConfig(burn_in=1, samples=1)
    )
    assert values(model.score(documents(spark, [(1, "word")]))) == [(1, 2, 0, 0, 0, 1)]
    assert model.score(documents(spark, [])).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    held_out_df = queries.score_document_likelihoods(spark, medium_tables).filter(
        "held_out"
    )
    gains = [
        score - base_score
        for score, base_score in values(held_out_df, "score", "base_score")
    ]
    assert len(gains) > 50
    assert np.mean(np.array(gains) > 0) > 0.9
