"""Test substring deduplication against a brute-force reference. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterbook.llm.substring_dedup import remove_duplicate_substrings
from musterbook.llm.suffix_buckets import compute_bucket_pointers
from tests.compare import values
from tests.llm.corpora import documents, id_sort_key, edge_case_documents, random_text


def brute_force(rows, length):
    rows = sorted(
        ((n, (text or "").encode()) for n, text in rows),
        key=lambda row: id_sort_key(row[0]),
    )
    first_seen = {}
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_seen.setdefault(data[offset : offset + length], doc_id) != doc_id:
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        deduplicated = bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
        yield doc_id, len(data), spans, deduplicated, deduplicated.decode(
            errors="ignore"
        )


def run_substring_dedup(spark, rows, **options):
    return Counter(
        (doc_id, size, tuple((span["start"], span["end"]) for span in spans), *rest)
        for doc_id, size, spans, *rest in values(
            remove_duplicate_substrings(documents(spark, rows), **options)
        )
    )


@given(
    st.lists(st.text("\x00a", max_size=70), min_size=1, max_size=4), st.integers(1, 40)
)
def test_bucket_pointers_sort_suffixes_lexicographically(strings, depth):
    strings = [string.encode() for string in [*strings, strings[0] + "a"]]
    text = b"".join(strings)
    suffix_lengths = np.concatenate(
        [np.arange(len(string), 0, -1) for string in strings]
    )
    pointers = compute_bucket_pointers(
        np.frombuffer(text, np.uint8), suffix_lengths, depth
    )
    buckets = sorted(
        {
            (pointers[i], text[i : i + depth])
            for i in np.flatnonzero(suffix_lengths >= depth)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(buckets, buckets[1:]))


@pytest.mark.parametrize("options", [{}, {"block_bytes": 30_000, "hot_anchor": 3}])
def test_matches_reference_on_injected_duplicates_and_edge_cases(spark, options):
    passage = random_text(1, 80)
    line = random_text(2, 12)
    min_length_text = random_text(3, 20, "abcdef")[:50]
    rows = [
        *edge_case_documents(),
        *(
            (n, f"{random_text(n, 15)}\n{line}\n{random_text(-n - 1000, 15)}")
            for n in range(100, 160)
        ),
        (1, f"{passage} {passage} <{min_length_text}>"),
        (2, f"{passage[100:300]}é{passage[:200]}"),
        (3, f"[{min_length_text}]"),
        (4, f"({min_length_text[:49]})"),
        (5, min_length_text[:25]),
        (6, min_length_text[25:]),
        (7, "a" * 5000),
        (8, "b" + "a" * 70 + "ab" * 200),
        (9999, "new " + random_text(904, 60_000)[1000:]),
    ]
    expected = Counter(brute_force(rows, 50))
    assert (3, 52, ((1, 51),), b"[]", "[]") in expected
    assert run_substring_dedup(spark, rows, **options) == expected


@pytest.mark.parametrize("length", [1, 13, 100])
def test_matches_reference_across_min_lengths_on_small_alphabet(spark, length):
    rng = random.Random(length)
    fragments = ["a", "b"] if length < 50 else ["a" * 9, "ab" * 6]
    rows = [
        (n // 2, "".join(rng.choices(fragments, k=rng.randrange(120))))
        for n in range(60)
    ]
    actual = run_substring_dedup(
        spark, rows, min_length=length, block_bytes=3000, hot_anchor=40
    )
    assert actual == Counter(brute_force(rows, length))
    assert any(spans for _, _, spans, *_ in actual)


def test_handles_empty_input_and_null_text(spark):
    assert not run_substring_dedup(spark, [])
    assert run_substring_dedup(spark, [(1, None)]) == {(1, 0, (), b"", ""): 1}
