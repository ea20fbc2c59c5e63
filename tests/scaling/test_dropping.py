"""Test that an anti join on a small key set is exact and that most rows bypass the join."""

import pytest

from musterbook.operators import lookup
from tests.compare import values


@pytest.mark.parametrize("words", [1, 2**19])
def test_only_prefilter_candidates_are_joined(spark, monkeypatch, words):
    monkeypatch.setattr(lookup, "_SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr("id", "nullif(id div 2, 9) AS key")
    keys_df = spark.sql("VALUES (3L), (3L), (700L), (5000L), (NULL) AS unwanted (key)")
    expected = [(n,) for n in range(2000) if n // 2 not in (3, 700)]
    assert sorted(values(lookup.anti_join_keys(df, keys_df), "id")) == expected
    assert lookup.bitmap_prefilter(df, keys_df).count() < 300
