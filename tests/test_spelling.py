"""Check fuzzy matching against brute-force pairwise comparison."""

import random
import string
from itertools import combinations

from musterbook.plans.audits import queries
from tests.compare import assert_same_rows, fetch_reference_rows, values
from tests.samples import shift, signup


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def check_typo_suggestions(spark, data_dir):
    blocking_key_sql = "(shift_date, start_min, location_key)::TEXT AS place"
    shifts = fetch_reference_rows(
        data_dir, f"SELECT *, {blocking_key_sql} FROM shift_status"
    )
    expected = []
    for unmatched in (row for row in shifts if not row["slots"]):
        candidates = (
            row["task_key"]
            for row in shifts
            if row["slots"] and row["place"] == unmatched["place"]
        )
        scored = (
            (edit_distance(unmatched["task_key"], task), task) for task in candidates
        )
        distance, task = min(
            (pair for pair in scored if pair[0] <= 3), default=(None, None)
        )
        expected.append({**unmatched, "suggested_task_key": task, "distance": distance})
    assert any(row["distance"] for row in expected)
    assert_same_rows(queries.task_typo_suggestions(spark, data_dir), expected)


def check_similar_names(spark, data_dir):
    names = {
        row["who"].strip().casefold()
        for row in fetch_reference_rows(data_dir, "SELECT who FROM claimed")
    }
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    jaccard_scores = {
        (
            left,
            right,
            len(trigrams[left] & trigrams[right])
            / len(trigrams[left] | trigrams[right]),
        )
        for left, right in combinations(sorted(trigrams), 2)
    }
    expected = {pair for pair in jaccard_scores if pair[2] >= 0.8}
    actual = values(queries.similar_display_names(spark, data_dir))
    assert expected and set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected)


def test_typo_suggestions_match_reference(spark, any_tables):
    check_typo_suggestions(spark, any_tables)


def test_typo_suggestions_for_short_and_repetitive_tasks(spark, tables_of):
    rng = random.Random(0)
    tasks = ["".join(rng.choices("abé𠮷", k=rng.randint(0, 15))) for _ in range(260)]
    truncated_tasks = [task[1:-2] for task in tasks[:60]]
    check_typo_suggestions(
        spark,
        tables_of(
            venue_rules=[{"keyword": "", "location": "Arena"}],
            shifts=[shift(1, task=task) for task in tasks[:60]],
            signups=[signup("Amy", task=task) for task in tasks[60:] + truncated_tasks],
        ),
    )


def test_similar_names(spark, small_tables):
    check_similar_names(spark, small_tables)


def test_similar_names_with_skewed_bucket(spark, tables_of, split_groups):
    rng = random.Random(0)
    prefixes = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(300)]
    prefixes += [prefix[1:] for prefix in prefixes[:60]]
    names = [f"{prefix} of the Harbour Volunteer Agency" for prefix in prefixes]
    names += ["ab", " ABC", "abc", ""]
    check_similar_names(
        spark, tables_of(signups=[signup("Amy", who=name) for name in names])
    )
