"""Test language identification. The languages defined here are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook.llm import queries
from musterbook.llm.language_id import LanguageModel, SuffixAutomaton
from tests.compare import get_physical_plan, values
from tests.llm.corpora import row_multiset, random_text, table

ALPHABETS = {"aa": "aeioklmn", "bb": "aeiurstß", "cc": "aoпривет"}


def make_labelled_df(spark, rows):
    return table(spark, rows, doc_id="int64", text="string", lang="string")


@pytest.fixture(scope="module")
def training_rows():
    rows = [
        (n, random_text(n, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(12)
    ]
    return [
        *rows,
        *[rows[0]] * 40,
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "words", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return LanguageModel.fit(make_labelled_df(spark, training_rows))


@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_count_uses_greedy_longest_matches(reference, text):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    padded_batch = np.frombuffer(text.encode() + b"\xff\xff", np.uint8)[None]
    assert SuffixAutomaton.of(reference.encode()).count_phrases(padded_batch) == [
        num_phrases
    ]


def test_edge_case_texts(spark, model):
    mostly_bb = random_text(50, 300, ALPHABETS["aa"]) + random_text(
        51, 50_000, ALPHABETS["bb"]
    )
    uppercase_cc = random_text(52, 20, ALPHABETS["cc"]).upper()
    texts = [
        (1, None),
        (2, ""),
        (3, "12 !?"),
        (None, uppercase_cc),
        (4, mostly_bb),
        (4, mostly_bb),
    ]
    docs = make_labelled_df(spark, [(*row, "aa") for row in [*texts, (5, "語語語")]])
    predictions_df = model.predict(docs).filter("doc_id IS DISTINCT FROM 5")
    assert row_multiset(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score, 3)")
    ) == {
        (1, "und", 0): 1,
        (2, "und", 0): 1,
        (3, "und", 0): 1,
        (None, "cc", 1): 1,
        (4, "bb", 1): 2,
    }
    identified_df = model.keep_identified(docs)
    assert identified_df.columns == docs.columns
    assert row_multiset(identified_df, "doc_id", "found") == {
        (None, "mine"): 1,
        (4, "mine"): 2,
    }


def test_breaks_ties_alphabetically(spark):
    docs = make_labelled_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    assert row_multiset(
        LanguageModel.fit(docs).predict(docs), "lang_pred", "score"
    ) == {("yy", 0.5): 2}


def test_predicts_undetermined_without_training_labels(spark):
    model = LanguageModel.fit(make_labelled_df(spark, []))
    assert values(model.predict(make_labelled_df(spark, [(1, "words", None)]))) == [
        (1, "und", 0, None)
    ]
    assert model.predict(make_labelled_df(spark, [])).isEmpty()


def test_fit_enforces_model_size_limits(spark, training_rows):
    docs = make_labelled_df(spark, training_rows)
    small_model = LanguageModel.fit(docs, reference_bytes=1500, sample_rows=5)
    sizes = {
        lang: automaton.reference_bytes
        for lang, automaton in small_model.automata.items()
    }
    assert sizes == dict.fromkeys(ALPHABETS, 1500)
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(docs, max_languages=2)


def test_held_out_accuracy(spark, medium_tables):
    true_labels = dict(
        values(queries.read_table(spark, medium_tables, "documents"), "doc_id", "lang")
    )
    predictions_df = queries.identify_document_languages(spark, medium_tables)
    assert "Exchange" not in get_physical_plan(predictions_df)
    held_out = values(predictions_df.filter("held_out"), "doc_id", "lang_pred")
    assert len(held_out) > 200
    assert np.mean([true_labels[doc_id] == lang for doc_id, lang in held_out]) >= 0.97
