"""Small tools for stacking, repeating, matching and deriving rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from musterbook.session import shuffle_partitions

_REPEAT_BLOCK = 4096
_RANGE_BLOCK = 32
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates and padding absent columns with nulls."""
    return reduce(
        lambda top, bottom: top.unionByName(bottom, allowMissingColumns=True), frames
    )


def sum_by(keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Total every other column of ``frames`` per key, with 0 where a frame lacks the key.

    This does the work of an aggregation per frame and a full outer join in one shuffle.
    """
    stacked = union_by_name(*frames)
    measures = [name for name in stacked.columns if name not in keys]
    return stacked.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    )


def repartition_across_cores(frame: DataFrame, row_id: Sequence[str]) -> DataFrame:
    """Deal out a table so small that one task might read all of it, ahead of costly parsing."""
    if (
        frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > _ROW_GROUP_BYTES
    ):
        return frame
    return frame.repartition(
        frame.sparkSession.sparkContext.defaultParallelism, *row_id
    )


def repeat_rows(
    frame: DataFrame, count: str, name: str, row_id: Sequence[str]
) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 1; none unless it is positive.

    Copies are made in blocks that are dealt out over the cluster, so one huge count neither
    builds a huge array nor lands on one task.
    """
    first = f"_block * {_REPEAT_BLOCK} + 1"
    last = f"least((_block + 1) * {_REPEAT_BLOCK}, {count})"
    return (
        frame.filter(f"{count} > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, ({count} - 1) div {_REPEAT_BLOCK})) AS _block"
        )
        .repartition(shuffle_partitions(frame.sparkSession), *row_id, "_block")
        .selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
        .drop("_block")
    )


def join_ranges(
    numbered: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    number: str,
    how: str = "inner",
) -> DataFrame:
    """Give each row the range of its key in which its ``number`` lies.

    ``ranges`` run from ``first_no`` to ``last_no``, from 1 up, and do not overlap. The sides meet
    on short blocks of numbers, so ranges are not expanded one by one and no key is hot.
    """
    first_block = f"first_no div {_RANGE_BLOCK}"
    spanning = ranges.selectExpr(
        "*", f"last_no div {_RANGE_BLOCK} - {first_block} + 1 AS _blocks"
    )
    copies = {key: f"_range_{key}" for key in keys}
    blocks = repeat_rows(spanning, "_blocks", "_nth", [*keys, "first_no"])
    conditions = [
        *(f"{key} = {copy}" for key, copy in copies.items()),
        f"{number} div {_RANGE_BLOCK} = {first_block} + _nth - 1",
        f"{number} BETWEEN first_no AND last_no",
    ]
    # Few ranges can make any number of blocks, so their estimated size must not earn a broadcast.
    other_side = blocks.withColumnsRenamed(copies).hint("merge")
    joined = numbered.join(other_side, expr(" AND ".join(conditions)), how)
    return joined.drop(*copies.values(), "_blocks", "_nth")


def with_columns_evaluated_once(
    frame: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns whose expressions are too costly to evaluate twice.

    The optimizer copies a projected expression into every filter and join condition that it
    pushes down. It does not look through a generator, so this emits the values from one.
    """
    others = [name for name in frame.columns if name not in columns]
    emitted = expr(f"inline(array(struct({', '.join(columns)})))")
    return frame.withColumns(dict(columns)).select(*others, emitted)
