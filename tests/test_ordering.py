"""Test running aggregates, salted joins and row repetition for correctness and skew handling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from musterbook.operators.lookup import KeyFilter
from musterbook.operators.ordering import (
    max_before,
    min_after,
    add_row_numbers,
    add_running_aggregates,
    sum_before,
)
from musterbook.operators.rows import repeat_rows
from musterbook.operators.skew import HotKeys, skew_join
from musterbook.scratch import stage_table
from tests.compare import get_physical_plan, setting, values

ROWS = 600_000


@pytest.fixture
def lopsided(spark):
    """Yield a DataFrame with a third of its rows on one key, with AQE coalescing disabled."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield spark.range(ROWS).selectExpr("id", "IF(id % 3 = 0, -1, id div 5) AS key")


def max_hot_key_share(df) -> float:
    """Return the largest fraction of the hot key's rows in any single partition."""
    rows_pdf = df.select("*", spark_partition_id().alias("task")).toArrow().to_pandas()
    return rows_pdf[rows_pdf.key == -1].task.value_counts(normalize=True).max()


@pytest.mark.parametrize("group", [["team"], []])
def test_running_aggregates_match_reference(spark, either_way, group):
    choice = random.Random(0).choice
    names = [None, "", "Ｚ", "𠮷"]
    rows = [
        (
            n,
            choice(["a", "a", None, None, f"t{n % 40}"]),
            choice(names),
            choice([None, -2, n]),
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(rows, "id bigint, team string, name string, amount int")
    base_aggs = {"total": sum_before("amount"), "least_later": min_after("amount")}
    result_df = add_running_aggregates(
        df, group, ["name", "id"], base_aggs, {"peak": max_before("total")}
    )

    expected = []
    for team in {row[1] if group else None for row in rows}:
        group_rows = [row for row in rows if not group or row[1] == team]
        group_rows.sort(key=lambda row: (row[2] is None, row[2] or "", row[0]))
        totals = []
        for index, row in enumerate(group_rows):
            following = [
                other[3] for other in group_rows[index + 1 :] if other[3] is not None
            ]
            total = sum(other[3] or 0 for other in group_rows[:index])
            expected.append(
                (*row, total, min(following, default=None), max(totals, default=None))
            )
            totals.append(total)
    assert sorted(values(result_df)) == sorted(expected)


def test_global_row_numbers_follow_sort_order(spark, either_way):
    shuffled_df = spark.range(500).selectExpr("id", "hash(id) AS value").repartition(5)
    actual = values(add_row_numbers(shuffled_df, ["value", "id"]), "position", "value")
    assert actual == list(enumerate(sorted(value for _, value in actual), 1))


def test_add_row_numbers_handles_empty_input(spark):
    assert values(add_row_numbers(spark.range(0), ["id"])) == []


def test_ranking_spreads_hot_key_across_partitions(lopsided):
    ranked_df = add_row_numbers(lopsided, ["id"], ["key"])
    assert max_hot_key_share(ranked_df) < 0.5
    assert ranked_df.where("key = -1 AND position != id div 3 + 1").isEmpty()


def test_skew_join_spreads_hot_key_across_partitions(lopsided):
    joined_df = skew_join(
        lopsided, lopsided.groupBy("key").count().hint("merge"), ["key"]
    )
    assert max_hot_key_share(joined_df) < 0.5
    assert joined_df.count() == ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, split_groups, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "array(1, 2, NULL, id)[CAST(id % 4 AS int)] AS key"
    )
    right_df = spark.sql(
        "VALUES (1L, 'a'), (1L, 'b'), (7L, 'c'), (NULL, 'd') AS other (key, tag)"
    )
    hot_keys = HotKeys.of(skewed_df, ["key"])
    assert len(hot_keys.lanes) == 3
    expected_df = skewed_df.join(right_df, "key", how)
    assert Counter(values(hot_keys.join(skewed_df, right_df, how))) == Counter(
        values(expected_df)
    )


def test_skew_join_rejects_joins_that_preserve_replicated_side(spark):
    with pytest.raises(ValueError, match="repeat unmatched rows"):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("allowance", [10**6, 10])
def test_keys_are_broadcast_only_within_size_limit(spark, split_groups, allowance):
    staged_df = stage_table(
        spark.range(90).selectExpr("id", "IF(id < 30, 40, id) AS key")
    )
    keys_df = spark.sql("VALUES (40L), (42L), (500L), (NULL) AS wanted (key)")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        filtered_df = KeyFilter(keys_df, allowance).pick(staged_df)
        assert sorted(values(filtered_df, "id")) == [(n,) for n in [*range(30), 40, 42]]
        assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == (
            allowance > 10
        )
        assert "GreaterThanOrEqual(key,40)" in get_physical_plan(filtered_df)


def test_repeat_rows_spreads_large_count_across_partitions(spark):
    counts_df = spark.sql(
        "VALUES (-1, 200000), (2, 0), (3, -4), (4, NULL), (5, 1) AS counts (key, n)"
    )
    repeated_df = repeat_rows(counts_df, "n", "copy", ["key"])
    summary_df = repeated_df.groupBy("key").agg(
        F.min("copy"), F.max("copy"), count_distinct("copy")
    )
    assert sorted(values(summary_df)) == [(-1, 1, 200_000, 200_000), (5, 1, 1, 1)]
    assert max_hot_key_share(repeated_df) < 0.5
