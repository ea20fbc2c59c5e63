"""Recommend new roles to volunteers using item-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    desc_nulls_last,
    explode_outer,
    expr,
)

from musterbook.functions.text import extract_role
from musterbook.learning.training import report_quality
from musterbook.operators.catalog import filter_shifts_with_capacity
from musterbook.operators.ordering import add_row_numbers, top_per_group
from musterbook.operators.rows import (
    with_columns_evaluated_once,
    repeat_rows,
    union_by_name,
)
from musterbook.operators.skew import HotKeys, skew_join
from musterbook.scratch import checkpoint
from musterbook.session import shuffle_partitions

# Added to the similarity denominator to down-weight roles with few volunteers.
_SHRINKAGE = 10
_ADDRESS_ROLE_KEY = ["address", "role"]


def recommend_roles(
    signups: DataFrame, catalog: DataFrame, season: int, output_dir: str, top_k: int = 3
) -> DataFrame:
    """Recommend up to ``top_k`` available, untried roles to each address seen before ``season``.

    Each role in an address's history scores each available role by the fraction of its volunteers
    who have tried both. Scores and volunteers are both weighted by the role's share of the
    respective history. Any remaining recommendations fall back to the most popular roles. The hit
    rate on later signups is written to ``output_dir``, along with a popularity baseline.
    """
    role_signups = with_columns_evaluated_once(
        signups, {"role": extract_role("task")}
    ).dropna(subset=[*_ADDRESS_ROLE_KEY, "season"])
    role_counts = checkpoint(
        role_signups.groupBy(*_ADDRESS_ROLE_KEY).agg(
            expr(f"count_if(season < {season}) AS times")
        )
    )
    history = role_counts.filter("times > 0")
    upcoming_shifts = filter_shifts_with_capacity(catalog).filter(
        f"year(shift_date) >= {season}"
    )
    available_roles = checkpoint(
        upcoming_shifts.select(extract_role("task").alias("role")).distinct()
    )

    popular = checkpoint(_get_popular_candidates(history, available_roles, top_k))
    recommendations = checkpoint(
        _rank_candidate_roles(history, available_roles, popular, top_k)
    )

    new_roles = role_counts.filter("times = 0")
    ground_truth = HotKeys.of(new_roles, ["address"]).join(
        skew_join(new_roles, available_roles, ["role"], "left_semi"),
        recommendations.filter("choice = 1").select("address"),
        "left_semi",
    )
    report_quality(
        _compute_hit_rates(ground_truth, recommendations, popular), output_dir
    )
    return recommendations


def _rank_candidate_roles(
    history: DataFrame, available_roles: DataFrame, popular: DataFrame, top_k: int
) -> DataFrame:
    """Rank related and popular roles for each address, excluding roles already in its history."""
    tried_roles = skew_join(history, available_roles, ["role"], "left_semi")
    hot_keys = HotKeys.of(history, ["address"])
    totals = history.groupBy("address").agg(F.sum("times").alias("total"))
    affinities = checkpoint(
        hot_keys.join(history, totals).selectExpr(
            "address",
            "role AS favorite",
            "CAST(times / total AS decimal(12, 10)) AS fondness",
        )
    )
    cooccurrences = hot_keys.join(tried_roles, affinities)
    # Shuffle scores as arrays and explode them only after repartitioning by address.
    combined = union_by_name(
        skew_join(
            affinities, _find_related_roles(cooccurrences, affinities), ["favorite"]
        ),
        popular,
        tried_roles.select(*_ADDRESS_ROLE_KEY, "times"),
    )
    candidates = (
        combined.repartition(shuffle_partitions(combined.sparkSession), "address")
        .withColumn("related", explode_outer("related"))
        .groupBy("address", coalesce("role", "related.role").alias("role"))
        .agg(
            # Decimal sums are order-independent, which keeps tie-breaking deterministic.
            expr("sum(CAST(fondness * related.share AS decimal(18, 10))) AS score"),
            F.min("popularity").alias("popularity"),
            count("times").alias("tried"),
        )
        .filter("tried = 0")
    )
    sort_order = [desc_nulls_last("score"), asc_nulls_last("popularity"), "role"]
    ranked = top_per_group(candidates, ["address"], sort_order, top_k, "choice")
    return ranked.select("address", "choice", "role")


def _find_related_roles(cooccurrences: DataFrame, affinities: DataFrame) -> DataFrame:
    """For each role, collect the co-occurring available roles and their similarity scores."""
    affinity_totals = affinities.groupBy("favorite").agg(
        F.sum("fondness").alias("fans")
    )
    return (
        cooccurrences.groupBy("favorite", "role")
        .agg(F.sum("fondness").cast("double").alias("count"))
        .join(affinity_totals, "favorite")
        .groupBy("favorite")
        .agg(
            expr(
                f"collect_list(struct(role, count / (fans + {_SHRINKAGE}) AS share)) AS related"
            )
        )
    )


def _get_popular_candidates(
    history: DataFrame, available_roles: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``top_k`` most popular available roles that each address has not tried."""
    role_popularity = history.groupBy("role").agg(expr("-count(*) AS rarity"))
    ranked = add_row_numbers(
        checkpoint(available_roles.join(role_popularity, "role", "left")),
        ["rarity", "role"],
        name="popularity",
    )
    # For an address that has tried n roles, only the first n + top_k need to be considered.
    search_depth = history.groupBy("address").agg(expr(f"count(*) + {top_k} AS depth"))
    candidate_ranks = checkpoint(
        repeat_rows(search_depth, "depth", "popularity", ["address"])
    )
    untried_roles = skew_join(candidate_ranks, ranked, ["popularity"]).join(
        history, _ADDRESS_ROLE_KEY, "left_anti"
    )
    return top_per_group(
        untried_roles, ["address"], ["popularity"], top_k, "_place"
    ).select(*_ADDRESS_ROLE_KEY, "popularity")


def _compute_hit_rates(
    ground_truth: DataFrame, recommendations: DataFrame, popular: DataFrame
) -> DataFrame:
    """Compute recommender and baseline hit rates over addresses that later tried a new role."""
    return (
        ground_truth.join(recommendations, _ADDRESS_ROLE_KEY, "left")
        .join(popular, _ADDRESS_ROLE_KEY, "left")
        .groupBy("address")
        .agg(
            expr("sign(count(choice)) AS hit"),
            expr("sign(count(popularity)) AS popular_hit"),
        )
        .selectExpr(
            "count(*) AS testable_addresses",
            "avg(hit) AS hit_rate",
            "avg(popular_hit) AS popular_hit_rate",
        )
    )
