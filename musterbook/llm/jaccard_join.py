"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

Uses prefix filtering as in PPJoin+ (Xiao, Wang, Lin and Yu, 2008). With n-grams ordered rarest
first, two similar sets must share an n-gram in their short prefixes. Sets are joined on prefix
n-grams, candidate pairs are pruned by the length, positional and suffix filters, and each remaining
pair is verified once. Identical sets are deduplicated before the join.

Text is split on ASCII whitespace, with A-Z lowercased. A text of fewer than ``ngram`` words is one
n-gram. A null or wordless text has no n-grams and matches nothing. Null ids sort last. Rows with
duplicate ids are compared like any others. Empty input produces no rows. N-grams are compared by
55-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from musterbook.llm.columns import with_row_struct
from musterbook.llm.shingle_sets import TokenSet, build_shingle_sets
from musterbook.llm.text_blocks import BLOCK_BYTES
from musterbook.llm.workspace import Workspace, stage
from musterbook.operators.graph import connected_components
from musterbook.operators.ordering import top_per_group
from musterbook.operators.rows import union_by_name
from musterbook.operators.skew import HotKeys, skew_join

NGRAM_SIZE = 5
SIMILARITY_THRESHOLD = 0.75
# Target number of sets per salt bucket when joining on a prefix n-gram.
SETS_PER_BUCKET = 512


class JaccardJoin:
    """Stages the shingle sets and prefixes of ``docs`` to find similar pairs or their components."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = SIMILARITY_THRESHOLD,
        ngram: int = NGRAM_SIZE,
        block_bytes: int = BLOCK_BYTES,
        lane_sets: int = SETS_PER_BUCKET,
    ) -> None:
        if not 0 < threshold <= 1 or ngram < 1:
            raise ValueError("threshold must lie in (0, 1], and ngram must be positive")
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._lane_sets = lane_sets
        shingled = build_shingle_sets(docs, ngram, self._threshold, block_bytes)
        self._documents = stage(
            shingled.withColumn("document", _document_key("digest")).drop("digest")
        )
        self._sets = stage(
            self._documents.filter("set_key IS NOT NULL")
            .groupBy("set_key", "size")
            .agg(
                F.min("document").alias("document"),
                count("*").alias("copies"),
                first("tokens").alias("tokens"),
                first("prefix").alias("prefix"),
            )
            .withColumn("node", monotonically_increasing_id())
            .withColumn("shared", expr("octet_length(tokens) div 8"))
        )
        # ``rest`` is the number of tokens remaining in the set, including this one.
        exploded = self._sets.select("*", posexplode("prefix").alias("place", "token"))
        self._postings = exploded.selectExpr(
            "token", "node", "size", "shared - place AS rest"
        )
        self._hot_tokens = HotKeys.of(self._postings, ["token"], ["token", "node"])

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, set_id, component_size`` for each input row.

        ``component_id`` is the smallest id in the connected component, and ``set_id`` is the
        smallest id with an identical set. Pairs that are already transitively connected are
        skipped, so runtime is linear in the size of a large near-duplicate cluster.
        """
        return self._members.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "set_id",
            "component_size",
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets: ``set_id, other_set_id, overlap, similarity``."""
        numerator, denominator = self._overlap_share
        token_counts = self._postings.groupBy("token").count().filter("count > 1")
        postings = self._hot_tokens.join(
            self._postings, token_counts.select("token", self._lanes("count"))
        )
        # An even shorter prefix is sufficient for the smaller set of a pair.
        probes = postings.filter(f"rest * {denominator} >= 2 * size * {numerator}")
        pairs = self._pairs(probes, postings, "(size, node) < (other.size, other.node)")
        return self._verified(stage(pairs)).selectExpr(
            "least(left, right).doc_id AS set_id",
            "greatest(left, right).doc_id AS other_set_id",
            "overlap",
            "similarity",
        )

    def one_per_component(self) -> DataFrame:
        """Return the first document of each component with all its columns, dropping duplicate rows."""
        representatives = self._members.filter("leads").select("document")
        keyed_docs = with_row_struct(self._docs).withColumn(
            "document", _document_key("xxhash64(text)")
        )
        matched_docs = keyed_docs.join(representatives, "document", "left_semi")
        row_hash = xxhash64(col("row").cast("string"))
        return top_per_group(matched_docs, ["document"], [row_hash], 1, "copy").select(
            "row.*"
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Every document, with its component's representative in the ``leader`` column."""
        with Workspace(self._docs.sparkSession) as workspace:
            sets = self._sets.select("node", "set_key", "document", "copies")
            sets = workspace.stage(_labeled(sets, self._connect(workspace)))
            component_stats = sets.groupBy("component").agg(
                F.min("document").alias("leader"),
                F.sum("copies").alias("component_size"),
            )
            set_components = stage(
                skew_join(
                    sets, component_stats, ["component"], row_id=["node"]
                ).selectExpr(
                    "set_key", "leader", "document.doc_id AS set_id", "component_size"
                )
            )
        documents = self._documents.select("doc_id", "size", "set_key", "document")
        empty_docs = documents.filter("set_key IS NULL").selectExpr(
            "*",
            "document AS leader",
            "true AS leads",
            "doc_id AS set_id",
            "1L AS component_size",
        )
        joined = skew_join(
            documents.dropna(subset="set_key"), set_components, ["set_key"]
        )
        return union_by_name(
            empty_docs, joined.withColumn("leads", expr("document = leader"))
        )

    def _connect(self, workspace: Workspace) -> DataFrame:
        """Compute ``node, component`` in two passes: hub pairs, then cross-component candidates."""
        hub_pairs = workspace.stage(self._pairs_with_hubs())
        components = connected_components(
            self._verified(hub_pairs).select("node", "neighbor")
        )

        labeled_postings = workspace.stage(_labeled(self._postings, components))
        candidates = self._pairs_across_components(labeled_postings, workspace)
        checked_pairs = union_by_name(
            hub_pairs, hub_pairs.selectExpr("neighbor AS node", "node AS neighbor")
        )
        unchecked_pairs = workspace.stage(
            candidates.join(checked_pairs, ["node", "neighbor"], "left_anti")
        )
        new_edges = workspace.stage(
            self._verified(unchecked_pairs).select("node", "neighbor")
        )
        if new_edges.isEmpty():
            return components
        return connected_components(
            union_by_name(
                new_edges, components.withColumnRenamed("component", "neighbor")
            )
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each set with each prefix token's hub, the set with the highest ``rest / size``."""
        hub_sort_key = "struct(rest / size AS share, node, size, rest)"
        hubs = self._postings.groupBy("token").agg(
            expr(f"max({hub_sort_key}) AS other"), count("*").alias("n")
        )
        return (
            self._hot_tokens.join(self._postings, hubs.filter("n > 1"))
            .filter(f"node != other.node AND {self._filters}")
            .groupBy(least("node", "other.node"), greatest("node", "other.node"))
            # The hub is joined last, so that its tokens are not shuffled once per pair.
            .agg(expr("min(struct(node, other.node AS neighbor)) AS pair"))
            .select("pair.*")
        )

    def _pairs_across_components(
        self, labeled_postings: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return all cross-component candidates. A token's largest component need not probe."""
        shared_tokens = (
            labeled_postings.groupBy("token", "component")
            .count()
            .groupBy("token")
            .agg(
                expr("max(struct(count, component)).component AS largest"),
                self._lanes("sum(count)"),
                count("*").alias("components"),
            )
            .filter("components > 1")
        )
        postings = workspace.stage(
            self._hot_tokens.join(labeled_postings, shared_tokens.drop("components"))
        )
        return self._pairs(
            postings.filter("component != largest"),
            postings,
            "other.component = largest OR component < other.component",
        )

    def _pairs(
        self, probes: DataFrame, postings: DataFrame, condition: str
    ) -> DataFrame:
        """Generate candidate pairs by joining on token, salting each token into ``lanes`` buckets."""
        salt_expr = "pmod(xxhash64(node), lanes) AS lane"
        return (
            probes.selectExpr("*", "explode(sequence(0L, lanes - 1)) AS lane")
            .join(
                postings.selectExpr("token", salt_expr, "struct(*) AS other"),
                ["token", "lane"],
            )
            .filter(f"({condition}) AND {self._filters}")
            .selectExpr(
                "least(node, other.node) AS node",
                "greatest(node, other.node) AS neighbor",
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter staged, distinct ``pairs`` by similarity, adding both documents and their overlap."""
        threshold = self._threshold

        def compute_overlaps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = (
                    _iter_token_sets(batch[f"{side}_set"]) for side in ("left", "right")
                )
                overlaps = [
                    left.overlap_if_similar(right, threshold)
                    for left, right in zip(*sides)
                ]
                output_batch = batch.drop_columns(["left_set", "right_set"])
                yield output_batch.append_column(
                    "overlap", pa.array(overlaps, pa.int64())
                )

        joined = pairs
        for join_key, side in (("node", "left"), ("neighbor", "right")):
            sets = self._sets.selectExpr(
                f"node AS {join_key}",
                f"document AS {side}",
                f"struct(size, tokens) AS {side}_set",
            )
            joined = HotKeys.of(pairs, [join_key]).join(joined, sets)
        joined = joined.withColumn("sizes", expr("left_set.size + right_set.size"))
        output_template = joined.drop("left_set", "right_set").withColumn(
            "overlap", col("sizes")
        )
        return (
            joined.mapInArrow(compute_overlaps, output_template.schema)
            .filter("overlap > 0")
            .withColumn("similarity", expr("overlap / (sizes - overlap)"))
        )

    def _lanes(self, count_expr: str) -> Column:
        return expr(f"ceil({count_expr} / {self._lane_sets}) AS lanes")

    @property
    def _overlap_share(self) -> tuple[int, int]:
        """The minimum ratio of overlap to combined set size, as ``(numerator, denominator)``."""
        return (
            self._threshold.numerator,
            self._threshold.numerator + self._threshold.denominator,
        )

    @property
    def _filters(self) -> str:
        """The length and positional filters. A similar pair passes at its first common token."""
        numerator, denominator = self._overlap_share
        return f"""least(size, other.size) * {denominator - numerator} >= greatest(size, other.size) * {numerator}
            AND least(rest, other.rest) * {denominator} >= (size + other.size) * {numerator}"""


def _document_key(digest_expr: str) -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids."""
    return expr(f"struct(doc_id IS NULL AS unnamed, doc_id, {digest_expr} AS digest)")


def _labeled(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _iter_token_sets(column: pa.StructArray) -> Iterator[TokenSet]:
    for size, tokens in zip(column.field("size").to_pylist(), column.field("tokens")):
        yield TokenSet(size, np.frombuffer(tokens.as_buffer(), np.int64))
