"""Fuzzy matching for misspelled tasks and near-duplicate display names."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    explode,
    expr,
    levenshtein,
    size,
    struct,
    transform,
    xxhash64,
)

from musterbook.functions.text import normalize, distinct_char_ngrams
from musterbook.operators import seating
from musterbook.operators.ordering import top_per_group
from musterbook.operators.rows import with_columns_evaluated_once, union_by_name
from musterbook.operators.skew import HotKeys, skew_join
from musterbook.schemas import SHIFT_KEY
from musterbook.scratch import checkpoint
from musterbook.session import shuffle_partitions

_START_KEY = ("shift_date", "start_min", "location_key")
_SHINGLE_LENGTH = 3
_SMALL_BUCKET_SIZE = 32


def suggest_task_corrections(
    signups: DataFrame, catalog: DataFrame, max_edits: int = 3
) -> DataFrame:
    """For shifts with signups but no slots, find the closest catalog task at that time and venue.

    Each edit affects at most one of a string's non-overlapping chunks, so a catalog task within
    ``max_edits`` must contain at least one of any ``max_edits + 1`` chunks. Only tasks containing
    one of the rarest chunks are compared by Levenshtein distance, with no false negatives.
    """
    fill_status = checkpoint(seating.shift_fill_status(signups, catalog))
    unmatched_shifts = fill_status.filter("slots = 0").select(*SHIFT_KEY, "signups")
    hot_keys = HotKeys.of(fill_status, _START_KEY, ["task_key"])
    unmatched_starts = unmatched_shifts.select(*_START_KEY).distinct()
    catalog_shifts = hot_keys.join(
        fill_status.filter("slots > 0"), unmatched_starts, "left_semi"
    )

    def build_chunk_size_sql(length_sql: str) -> str:
        return f"CAST(least({_SHINGLE_LENGTH}, greatest({length_sql}, 0) div {max_edits + 1}) AS int)"

    size_bounds = (
        build_chunk_size_sql(f"length(task_key) + {delta}")
        for delta in (-max_edits, max_edits)
    )
    inverted_index = checkpoint(
        catalog_shifts.selectExpr(
            *SHIFT_KEY, f"explode(sequence({', '.join(size_bounds)})) AS size"
        ).select(
            *_START_KEY,
            F.col("task_key").alias("candidate"),
            explode(distinct_char_ngrams("task_key", "size")).alias("chunk"),
        )
    )
    chunks = unmatched_shifts.selectExpr(
        *SHIFT_KEY, f"{build_chunk_size_sql('length(task_key)')} AS size"
    ).selectExpr(
        *SHIFT_KEY,
        """explode(transform(
            sequence(0, IF(size = 0, 0, CAST(length(task_key) div size AS int) - 1)),
            n -> substr(task_key, n * size + 1, size))) AS chunk""",
    )
    join_keys = [*_START_KEY, "chunk"]
    chunk_counts = skew_join(
        chunks, inverted_index.groupBy(*join_keys).count(), join_keys, "left"
    )
    rarest_chunks = top_per_group(
        chunk_counts, SHIFT_KEY, ["count", "chunk"], max_edits + 1, "_rarity"
    )
    best_matches = (
        skew_join(inverted_index, rarest_chunks, join_keys)
        .withColumn("distance", levenshtein("task_key", "candidate", max_edits))
        .filter("distance >= 0")
        .groupBy(*SHIFT_KEY)
        .agg(F.min(struct("distance", "candidate")).alias("best"))
    )
    return unmatched_shifts.join(best_matches, list(SHIFT_KEY), "left").selectExpr(
        *SHIFT_KEY, "signups", "best.candidate AS suggested_task_key", "best.distance"
    )


def find_similar_display_names(
    export: DataFrame,
    threshold: float = 0.8,
    num_bands: int = 20,
    hashes_per_band: int = 6,
) -> DataFrame:
    """Find pairs of display names whose trigram Jaccard similarity is at least ``threshold``.

    MinHash LSH generates candidate pairs, which are then scored exactly. With the defaults, a pair
    at the threshold becomes a candidate with probability 0.997, which rises with similarity.
    """
    names = (
        export.select("who")
        .distinct()
        .select(normalize("who").alias("name"))
        .filter(f"length(name) >= {_SHINGLE_LENGTH}")
        .repartition(shuffle_partitions(export.sparkSession), "name")
        .distinct()
    )
    bucket_members = _find_candidate_buckets(
        names, threshold, num_bands, hashes_per_band
    )
    left, right = (
        bucket_members.withColumnsRenamed(
            {col: f"{col}_{side}" for col in ("name", "size", "mask")}
        )
        for side in "ab"
    )
    # Each bit that differs between the masks implies a shingle present in only one of the names.
    prefilter_sql = f"""bit_count(mask_a ^ mask_b) * (1 + {threshold}BD)
        <= (size_a + size_b) * (1 - {threshold}BD)"""
    candidates = (
        skew_join(left, right.hint("merge"), ["bucket"])
        .filter(f"name_a < name_b AND {prefilter_sql}")
        .select("name_a", "name_b", "size_a", "size_b")
        .distinct()
    )
    common_shingles = array_intersect(
        *(distinct_char_ngrams(f"name_{side}", _SHINGLE_LENGTH) for side in "ab")
    )
    return (
        with_columns_evaluated_once(candidates, {"common": size(common_shingles)})
        .selectExpr(
            "name_a", "name_b", "common / (size_a + size_b - common) AS similarity"
        )
        .filter(F.col("similarity") >= threshold)
    )


def _find_candidate_buckets(
    names: DataFrame, threshold: float, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return a row per name and shared ``bucket``, with its shingle set's ``size`` and ``mask``."""
    hashes = transform(
        distinct_char_ngrams("name", _SHINGLE_LENGTH), lambda shingle: xxhash64(shingle)
    )
    mask_sql = "aggregate(hashes, 0L, (bits, hash) -> bits | shiftleft(1L, CAST(hash & 63 AS int)))"
    signatures = names.withColumn("hashes", hashes).select(
        "name",
        size("hashes").alias("size"),
        expr(mask_sql).alias("mask"),
        _compute_band_hashes(F.col("hashes"), num_bands, hashes_per_band).alias(
            "buckets"
        ),
    )
    bucketed_names = checkpoint(signatures).selectExpr(
        "name", "size", "mask", "explode(buckets) AS bucket"
    )
    shared_buckets = bucketed_names.groupBy("bucket").count().filter("count > 1")
    bucket_members = checkpoint(
        skew_join(bucketed_names, shared_buckets, ["bucket"], row_id=["name"])
    )
    small_buckets = bucket_members.filter(f"count <= {_SMALL_BUCKET_SIZE}").drop(
        "count"
    )
    large_buckets = bucket_members.filter(f"count > {_SMALL_BUCKET_SIZE}").drop("count")
    if large_buckets.isEmpty():
        return small_buckets
    return union_by_name(
        small_buckets, checkpoint(_split_by_rare_shingles(large_buckets, threshold))
    )


def _compute_band_hashes(
    shingle_hashes: Column, num_bands: int, hashes_per_band: int
) -> Column:
    """Compute one LSH bucket per band for each non-empty hash set, vectorized per Arrow batch."""
    shape = (num_bands, hashes_per_band)
    salts = np.random.default_rng(0).integers(1 << 63, size=shape, dtype=np.uint64)
    odd_multiplier = np.uint64(0x9E3779B97F4A7C15)

    @arrow_udf("array<bigint>")
    def band_hashes(hash_sets: pa.Array) -> pa.Array:
        values = hash_sets.flatten().to_numpy().view(np.uint64)
        offsets = hash_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        buckets = np.zeros((len(hash_sets), num_bands), dtype=np.uint64)
        for band, band_salts in enumerate(salts):
            for salt in band_salts:
                min_hashes = np.minimum.reduceat(
                    (values ^ salt) * odd_multiplier, starts
                )
                buckets[:, band] = buckets[:, band] * odd_multiplier + min_hashes
        output_offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(output_offsets, buckets.view(np.int64).ravel())

    return band_hashes(shingle_hashes)


def _split_by_rare_shingles(bucket_members: DataFrame, threshold: float) -> DataFrame:
    """Split large buckets by prefix filtering, without dropping any similar pair.

    Buckets grow large when names share a long substring. Similar names must also share one of
    their rarest shingles, so each name is re-bucketed by just enough of those to ensure a match.
    """
    join_keys = ["bucket", "piece"]
    shingles = bucket_members.withColumn(
        "piece", explode(distinct_char_ngrams("name", _SHINGLE_LENGTH))
    )
    rarity_rank_sql = (
        "row_number() OVER (PARTITION BY bucket, name ORDER BY count, piece)"
    )
    return (
        skew_join(shingles, shingles.groupBy(*join_keys).count(), join_keys)
        .withColumn("rarity", expr(rarity_rank_sql))
        .filter(f"count > 1 AND rarity <= size - ceil(size * {threshold}BD) + 1")
        .select("name", "size", "mask", xxhash64(*join_keys).alias("bucket"))
    )
