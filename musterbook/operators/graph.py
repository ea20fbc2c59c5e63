"""Graph algorithms implemented with joins and aggregations.

Each iteration is staged in shared storage to truncate lineage, so losing an executor costs at
most one iteration. Joins are salted for high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from musterbook.operators.rows import union_by_name
from musterbook.operators.skew import HotKeys, skew_join
from musterbook.scratch import stage_table

_STEPS_PER_STAGE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` assignments for undirected ``node, neighbor`` edges.

    A component's ID is its minimum node, which is omitted from the output rows. This alternates
    the large-star and small-star steps of Kiveris et al. (2014), so the iteration count grows
    with the logarithm of a component's size rather than with its diameter.
    """
    edges = stage_table(_canonicalize_edges(edges))
    while True:
        symmetric_edges = union_by_name(
            edges, edges.selectExpr("neighbor AS node", "node AS neighbor")
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            expr("least(node, min(neighbor)) AS lowest"), count("*").alias("degree")
        )
        if node_stats.filter("lowest < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("neighbor", "component")

        hot_keys = HotKeys.of(symmetric_edges, ["node"])
        large_star_edges = _canonicalize_edges(
            hot_keys.join(
                symmetric_edges.filter("neighbor > node"), node_stats
            ).selectExpr("neighbor AS node", "lowest AS neighbor")
        )
        min_neighbors = large_star_edges.groupBy("node").agg(
            F.min("neighbor").alias("lowest")
        )
        small_star_edges = hot_keys.join(large_star_edges, min_neighbors).selectExpr(
            "IF(neighbor = lowest, node, neighbor) AS node", "lowest AS neighbor"
        )
        edges = stage_table(_canonicalize_edges(small_star_edges))


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` given one ``node, parent`` link per node.

    Uses pointer doubling and stops when an iteration resolves no new nodes. Nodes in a cycle, or
    leading into one, are never resolved and are omitted.
    """
    state = stage_table(
        parent_links.selectExpr(
            "node", "parent AS root", "1L AS depth", "false AS done"
        )
    )
    unresolved_count = state.count()
    while unresolved_count:
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, done) AS next"
        )
        joined_df = skew_join(
            state.filter("NOT done"), ancestors, ["root"], "left", row_id=["node"]
        )
        updated_df = joined_df.selectExpr(
            "node",
            "coalesce(next.root, root) AS root",
            "depth + coalesce(next.depth, 0) AS depth",
            "coalesce(next.done, true) AS done",
        )
        state = stage_table(union_by_name(state.filter("done"), updated_df))
        previous_count = unresolved_count
        unresolved_count = state.filter("NOT done").count()
        if unresolved_count == previous_count:
            break
    return state.filter("done").drop("done")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node, rank`` after exactly ``iterations`` over distinct ``source, target`` edges.

    Initial ranks are uniform, and dangling nodes distribute their rank to all nodes. The mass
    distributed uniformly in each iteration is a scalar, so the result is a weighted sum of one
    unit of mass per node propagated over 0, 1, 2, ... hops. In a tree-like graph each hop reaches
    fewer nodes, which makes this far cheaper than recomputing every rank in every iteration.
    """
    hot_keys = HotKeys.of(edges, ["source"])
    source_weights = edges.groupBy("source").agg(
        expr(f"{damping}D / count(*) AS share")
    )
    weighted_edges = stage_table(hot_keys.join(edges, source_weights))

    node_count = nodes.count()
    frontier = nodes.selectExpr("node", "1D AS mass", "0 AS hops")
    mass_dfs, mass_by_hop = [frontier], {}
    for first_hop in range(1, iterations + 1, _STEPS_PER_STAGE):
        hop_dfs = []
        for hops in range(first_hop, min(first_hop + _STEPS_PER_STAGE, iterations + 1)):
            frontier = (
                hot_keys.join(
                    weighted_edges, frontier.selectExpr("node AS source", "mass")
                )
                .groupBy(col("target").alias("node"))
                .agg(expr("sum(mass * share) AS mass"), lit(hops).alias("hops"))
                .filter("node IS NOT NULL")
            )
            hop_dfs.append(frontier)
        mass_dfs.append(stage_table(union_by_name(*hop_dfs)))
        mass_by_hop.update(mass_dfs[-1].groupBy("hops").sum("mass").collect())
        if hops not in mass_by_hop:
            break
        frontier = mass_dfs[-1].filter(f"hops = {hops}")

    # Ranks always sum to 1, so any mass not propagated along edges is distributed uniformly.
    weights = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_hop.get(hops, 0) for hops, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated_mass) / max(node_count, 1))
    contribution = col("mass") * get(lit(weights), "hops")
    return (
        union_by_name(*mass_dfs).groupBy("node").agg(F.sum(contribution).alias("rank"))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node != neighbor")
        .selectExpr(
            "greatest(node, neighbor) AS node", "least(node, neighbor) AS neighbor"
        )
        .distinct()
    )
