"""Row numbers and running aggregates over groups of any size, up to the whole table.

A window processes each group in a single task. To handle skew, oversized groups are first split
into range buckets by sort order. Each bucket is windowed separately and merged with the
aggregates of the preceding buckets. If no group is oversized, a plain window is used.

Sort order is ascending with nulls last and should end in a unique tiebreaker column. The input is
read up to two extra times (for sampling and for bucket totals), so checkpoint it if it is
expensive or nondeterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, least

from musterbook.operators.pieces import BUCKET_COLUMN, RangeBuckets
from musterbook.operators.skew import repartition_by_row_count

PAGE_ROWS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over the rows strictly before, or after, each row."""

    function: str
    value: str
    # SQL template that merges the within-bucket result with the cross-bucket aggregate.
    merge: str
    backwards: bool = False

    def over(
        self, expr: str, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> str:
        """Build the SQL window expression that applies this aggregate to ``expr``."""
        direction = "DESC NULLS FIRST" if self.backwards else "ASC NULLS LAST"
        return f"""{self.function}({expr}) OVER (
            PARTITION BY {", ".join(group_cols)}
            ORDER BY {", ".join(f"{column} {direction}" for column in order_cols)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def sum_before(expr: str) -> RunningAggregate:
    """Define a sum over preceding rows, or 0 if there are none."""
    return RunningAggregate("sum", expr, "coalesce({}, 0) + coalesce({}, 0)")


def max_before(expr: str) -> RunningAggregate:
    """Define a maximum over preceding rows, or null if there are none."""
    return RunningAggregate("max", expr, "greatest({}, {})")


def min_before(expr: str) -> RunningAggregate:
    """Define a minimum over preceding rows, or null if there are none."""
    return RunningAggregate("min", expr, "least({}, {})")


def min_after(expr: str) -> RunningAggregate:
    """Define a minimum over following rows, or null if there are none."""
    return RunningAggregate("min", expr, "least({}, {})", backwards=True)


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
    row_id: Sequence[str] | None = None,
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per group, or over the whole table if ``group_cols`` is empty.

    Each pass maps new column names to aggregates and may reference columns from earlier passes.
    All passes share one shuffle. ``row_id`` lists inexpensive columns that identify rows for
    sampling. ``stand_in`` is a cheaper DataFrame with the same rows in the columns used here; it
    replaces ``df`` for sampling and bucket totals. Without grouping columns, the result is also
    physically sorted by ``order_cols``.
    """
    stats_source = df if stand_in is None else stand_in
    buckets, estimated_rows = RangeBuckets.find(
        stats_source, group_cols, order_cols, row_id or [*group_cols, *order_cols]
    )
    if buckets is None:
        df = repartition_by_row_count(df, group_cols, estimated_rows)
        for aggregates in passes:
            df = _apply_window_pass(
                df, group_cols, order_cols, aggregates, carried=None
            )
        return df

    df = buckets.label(df)
    stats_source = df if stand_in is None else buckets.label(stand_in)
    if group_cols:
        df = repartition_by_row_count(df, [*group_cols, BUCKET_COLUMN], estimated_rows)
    else:
        df = df.repartitionById(len(buckets.cuts) + 1, BUCKET_COLUMN)
    for aggregates in passes:
        carried = _cross_bucket_aggregates(
            stats_source, group_cols, buckets, aggregates
        )
        df = _apply_window_pass(
            df, [*group_cols, BUCKET_COLUMN], order_cols, aggregates, carried
        )
        if aggregates is not passes[-1]:
            stats_source = _apply_window_pass(
                stats_source,
                [*group_cols, BUCKET_COLUMN],
                order_cols,
                aggregates,
                carried,
            )
    return df.drop(BUCKET_COLUMN)


def add_row_numbers(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "position",
    row_id: Sequence[str] | None = None,
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Add 1-based row numbers, per group or globally. See :func:`add_running_aggregates`."""
    row_number = RunningAggregate("sum", "1", "coalesce({}, 0) + coalesce({}, 0) + 1")
    return add_running_aggregates(
        df, group_cols, order_cols, {name: row_number}, row_id=row_id, stand_in=stand_in
    )


def add_group_ids(
    df: DataFrame, group_cols: Sequence[str], row_id: str, name: str
) -> DataFrame:
    """Add each group's minimum ``row_id`` as ``name``, a compact surrogate key.

    Also adds ``opens_group``, which is true for the first row of each group.
    """
    return add_running_aggregates(
        df, group_cols, [row_id], {name: min_before(row_id)}, row_id=[row_id]
    ).withColumns({"opens_group": isnull(name), name: least(name, row_id)})


def paginate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    page_rows: int = PAGE_ROWS,
    stand_in: DataFrame | None = None,
) -> DataFrame:
    """Collect each group's ``value_col`` into ordered arrays of at most ``page_rows`` elements.

    Returns the grouping columns, a 1-based ``page`` and ``items``. The last column in
    ``order_cols`` must be unique.
    """
    return (
        add_row_numbers(
            df,
            order_cols,
            group_cols,
            "_line",
            row_id=order_cols[-1:],
            stand_in=stand_in,
        )
        .groupBy(*group_cols, F.expr(f"(_line - 1) div {page_rows} + 1 AS page"))
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(_line, {value_col}))).{value_col} AS items"
            )
        )
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``name``.

    For a ``limit`` up to 1,000, Spark applies the group limit map-side before the shuffle, so
    skewed groups are not a bottleneck.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(name, row_number).filter(f"{name} <= {limit}")


def _cross_bucket_aggregates(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    buckets: RangeBuckets,
    aggregates: Mapping[str, RunningAggregate],
) -> Column | None:
    """Build a struct column of aggregates over the group's preceding (or following) buckets."""
    if len(buckets.cuts) == 1:
        return None
    named_aggs = aggregates.items()
    bucket_totals = (
        bucketed_df.filter(buckets.suspect)
        .filter(f"{BUCKET_COLUMN} > 0")
        .groupBy(*group_cols, BUCKET_COLUMN)
        .agg(
            *(
                F.expr(f"{agg.function}({agg.value}) AS {name}")
                for name, agg in named_aggs
            )
        )
    )
    # This window processes one row per bucket, regardless of table size.
    partition_exprs = [*group_cols, f"{BUCKET_COLUMN} > 0"]
    fields = (
        f"{agg.over(name, partition_exprs, [BUCKET_COLUMN])} AS {name}"
        for name, agg in named_aggs
    )
    cross_bucket_df = bucket_totals.selectExpr(
        BUCKET_COLUMN, f"struct({', '.join(fields)}) AS carried"
    )
    return buckets.lookup(cross_bucket_df, "carried")


def _apply_window_pass(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    carried: Column | None,
) -> DataFrame:
    window_exprs = {
        name: agg.over(agg.value, partition_cols, order_cols)
        for name, agg in aggregates.items()
    }
    if carried is None:
        merge_exprs = {
            name: agg.merge.format(window_exprs[name], "NULL")
            for name, agg in aggregates.items()
        }
        return df.withColumns(_parse_expressions(merge_exprs))
    # Evaluate the windows first to keep the cross-bucket aggregates out of their shuffle.
    merge_exprs = {
        name: agg.merge.format(name, f"_carried.{name}")
        for name, agg in aggregates.items()
    }
    windowed_df = df.withColumns(_parse_expressions(window_exprs)).withColumn(
        "_carried", carried
    )
    return windowed_df.withColumns(_parse_expressions(merge_exprs)).drop("_carried")


def _parse_expressions(exprs: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.expr(sql) for name, sql in exprs.items()}
