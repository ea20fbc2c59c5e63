"""Exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries summary finds every digest that could account for more than ``1 / (num_counters + 1)``
of the rows. Those candidates are counted exactly, and the row to keep for each true heavy hitter is
broadcast, so their duplicates are resolved map-side. Every other group is below that threshold
and goes through a regular shuffle. Only DataFrame functions are used.

Texts are compared byte for byte, and null equals the empty string. The row with the largest
``doc_id`` is kept; null ids rank lowest. Identical rows are counted separately, and exactly one row
per group is kept even if ids tie. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    nth_value,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from musterbook.llm.columns import select_id_and_text, with_row_struct
from musterbook.llm.workspace import stage

NUM_COUNTERS = 4096
# Number of summaries merged per task, limiting its input to ``_MERGE_WIDTH * num_counters`` rows.
_MERGE_WIDTH = 256


def mark_duplicates(docs: DataFrame, num_counters: int = NUM_COUNTERS) -> DataFrame:
    """Return one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = _stage_digests(docs)
    tagged = digests.join(
        broadcast(find_verified_heavy_hitters(digests, num_counters)), "digest", "left"
    )
    heavy_hitter_rows = tagged.filter("winner IS NOT NULL")
    digest_window = Window.partitionBy("digest")
    remaining_rows = (
        tagged.filter("winner IS NULL")
        .select(*digests.columns)
        .withColumns(
            {
                "winner": F.max(_dedup_order_key()).over(digest_window),
                "group_size": count("*").over(digest_window),
            }
        )
    )
    return heavy_hitter_rows.unionByName(remaining_rows).selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "serial = winner.serial AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_duplicates(docs: DataFrame, num_counters: int = NUM_COUNTERS) -> DataFrame:
    """Deduplicate documents by text, preserving all input columns."""
    heavy_hitters = find_verified_heavy_hitters(_stage_digests(docs), num_counters)
    # Break ties on the id by row content, so that a retry keeps the same row.
    order = desc("row.doc_id"), xxhash64(col("row").cast("string"))
    return (
        with_row_struct(docs)
        .withColumn("digest", _text_digest())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter("winner IS NULL OR doc_id <=> winner.doc_id")
        .withColumn(
            "place", row_number().over(Window.partitionBy("digest").orderBy(*order))
        )
        .filter("place = 1")
        .select("row.*")
    )


def find_verified_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return ``digest, winner, group_size`` per heavy hitter, at most ``num_counters`` rows."""
    num_rows, num_partitions = digests.agg(count("*"), F.max("part") + 1).first()
    candidates = build_misra_gries_summary(
        digests, num_partitions or 1, num_counters
    ).select("digest")
    return stage(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(_dedup_order_key()).alias("winner"), count("*").alias("group_size"))
        .filter(f"group_size > {max(1, num_rows // (num_counters + 1))}")
    )


def build_misra_gries_summary(
    digests: DataFrame, num_partitions: int, num_counters: int
) -> DataFrame:
    """Summarize ``part, digest`` rows into at most ``num_counters`` rows of ``digest, weight``.

    Each partition is summarized, and the summaries are merged in a tree (Agarwal et al.,
    "Mergeable summaries", 2012). A weight underestimates the digest's count by at most
    ``num_rows / (num_counters + 1)``, so every digest with a higher count is included.
    """
    summaries = digests.withColumn("weight", lit(1))
    while True:
        totals = summaries.groupBy("part", "digest").agg(
            F.sum("weight").alias("weight")
        )
        summaries = _decrement_counters(totals, num_counters)
        if num_partitions == 1:
            return summaries.drop("part")
        num_partitions = -(-num_partitions // _MERGE_WIDTH)
        summaries = summaries.withColumn("part", expr(f"part div {_MERGE_WIDTH}"))


def _decrement_counters(totals: DataFrame, num_counters: int) -> DataFrame:
    """Decrement each summary's weights equally until at most ``num_counters`` remain positive."""
    summary_window = (
        Window.partitionBy("part")
        .orderBy(desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = coalesce(
        nth_value("weight", num_counters + 1).over(summary_window), lit(0)
    )
    return totals.withColumn("weight", col("weight") - decrement).filter("weight > 0")


def _stage_digests(docs: DataFrame) -> DataFrame:
    """Hash each text once. ``serial`` distinguishes identical rows and is stable once staged."""
    return stage(
        select_id_and_text(docs).select(
            "doc_id",
            _text_digest().alias("digest"),
            monotonically_increasing_id().alias("serial"),
            spark_partition_id().alias("part"),
        )
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _dedup_order_key() -> Column:
    return struct("doc_id", "serial")
