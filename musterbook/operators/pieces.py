"""Cutting oversized groups into ranges of their sort order, so that many tasks can share them."""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from musterbook.operators.rows import with_columns_evaluated_once
from musterbook.operators.skew import Sample, estimate_num_partitions
from musterbook.session import shuffle_partitions

BUCKET_COLUMN = "_piece"

_GLOBAL_GROUP_JSON = '{"whole":true}'
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RangeBuckets:
    """Sorted cut points, as JSON. Piece n starts at cut n; piece 0 is every group left whole.

    There are no more cuts than ``MAX_PIECES`` allows, so they can be constants of a plan. A row's
    piece then depends on its values alone, and a retried task finds the same one again.
    """

    cuts: list[str]
    key: Column
    key_type: StructType
    # A cheap test that every row of a cut group passes, and few others do.
    suspect: Column

    @classmethod
    def find(
        cls,
        frame: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str],
    ) -> "tuple[Pieces | None, int]":
        """Choose cuts from a sample, and estimate the number of rows.

        There are no pieces if no group needs a cut; the whole table always does. A table that
        turns out too large for the session's partitions is sampled again, for more pieces.
        """
        sort_key = _sort_key(group, order)
        sample = Sample.of(frame, sort_key, row_id)
        drawn = _collect_sorted_sample(sample, group)
        rows = sum(row.stands_for for row in drawn)
        tasks = estimate_num_partitions(frame.sparkSession, rows)
        if tasks > shuffle_partitions(frame.sparkSession):
            sample = Sample.of(frame, sort_key, row_id, tasks)
            drawn = _collect_sorted_sample(sample, group)

        sampled = defaultdict(list, {} if group else {(_GLOBAL_GROUP_JSON,): []})
        for _, key, *owner in drawn:
            sampled[tuple(owner)].append(key)
        hot = {
            owner: keys
            for owner, keys in sampled.items()
            if len(keys) > sample.hot_above or not group
        }
        if not hot:
            return None, rows

        cuts = []
        for (owner, *_), keys in hot.items():
            # A cut without a place sorts before every row of its group.
            cuts += [
                f'{{"owner":{owner}}}',
                *keys[sample.per_piece :: sample.per_piece],
            ]
        suspect = _group_hash_filter(group, [hashes for _, *hashes in hot])
        depth = _sort_prefix_length(
            [key for keys in hot.values() for key in keys], order, sample
        )
        key = _sort_key(group, order[:depth])
        key_type = frame.select(key).schema[0].dataType.toNullable()
        return cls(cuts, when(suspect, key.cast(key_type)), key_type, suspect), rows

    def label(self, frame: DataFrame) -> DataFrame:
        """Add each row's piece, found by binary search over the cuts.

        Each level of the search is a projection of its own. A loop in a higher-order function
        would be interpreted, and comparing structs is very slow there.
        """
        frame = frame.withColumns({"_key": self.key, "_passed": lit(0)})
        for height in reversed(range(len(self.cuts).bit_length())):
            level = _json_array_literal(
                self.cuts[2**height - 1 :: 2 ** (height + 1)], self.key_type
            )
            beyond = when(get(level, "_passed") <= col("_key"), 1).otherwise(0)
            frame = frame.withColumn("_passed", col("_passed") * 2 + beyond)
        owner = get(
            _json_array_literal(self.cuts, self.key_type)["owner"], expr("_passed - 1")
        )
        piece = when(owner == col("_key.owner"), col("_passed")).otherwise(0)
        return with_columns_evaluated_once(frame, {BUCKET_COLUMN: piece}).drop(
            "_key", "_passed"
        )

    def lookup(self, per_piece: DataFrame, name: str) -> Column:
        """For labeled rows, their piece's struct ``name`` from a frame of one row per piece."""
        found = dict(
            per_piece.select(
                BUCKET_COLUMN, to_json(name, _LOSSLESS_JSON_OPTIONS)
            ).collect()
        )
        entries = [found.get(piece, "{}") for piece in range(len(self.cuts) + 1)]
        return get(
            _json_array_literal(entries, per_piece.schema[name].dataType), BUCKET_COLUMN
        )


def _sort_key(group: Sequence[str], order: Sequence[str]) -> Column:
    # Structs compare nulls first, so each order column follows a flag that puts them last.
    return expr(
        f"""named_struct(
            'owner', struct({", ".join(group) or "true AS whole"}),
            'place', struct({", ".join(f"isnull({column}), {column}" for column in order)}))"""
    )


def _collect_sorted_sample(sample: Sample, group: Sequence[str]) -> list[Row]:
    """Each sampled row's ``stands_for``, key, owner, and the hashes of the owner's columns."""
    described = [
        to_json(part, _LOSSLESS_JSON_OPTIONS) for part in ("value", "value.owner")
    ]
    hashed = [xxhash64(f"value.owner.{column}") for column in group]
    in_order = sample.rows.orderBy("value").limit(sample.limit)
    return in_order.select("stands_for", *described, *hashed).collect()


def _group_hash_filter(
    group: Sequence[str], owner_hashes: Sequence[Sequence[int]]
) -> Column:
    # Tested column by column, so that each test can sink below the parsing of the others.
    tests = (
        f"xxhash64({column}) IN ({', '.join(f'{value}L' for value in sorted(set(values)))})"
        for column, values in zip(group, zip(*owner_hashes))
    )
    return expr(" AND ".join(tests) or "true")


def _sort_prefix_length(
    keys: Sequence[str], order: Sequence[str], sample: Sample
) -> int:
    """How many leading ``order`` columns leave no tie larger than a piece.

    Cutting on those alone means that counting the pieces need not read the others.
    """
    parsed = [json.loads(key) for key in keys]
    rows = [(str(key["owner"]), *map(key["place"].get, order)) for key in parsed]
    for depth in range(1, len(order)):
        ties = Counter(row[: depth + 1] for row in rows)
        if max(ties.values(), default=0) <= sample.per_piece:
            return depth
    return len(order)


def _json_array_literal(documents: Sequence[str], element: DataType) -> Column:
    """An array from JSON documents, which the optimizer folds into one literal."""
    return from_json(
        lit(f"[{','.join(documents)}]"), ArrayType(element), _LOSSLESS_JSON_OPTIONS
    )
