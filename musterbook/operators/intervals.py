"""Per-group interval operators: sessionization, overlap counting and interval scheduling.

Intervals are half-open, with integer bounds ``[span_start, span_end)``. Every operator uses a
sweep line in time order, which avoids pairwise comparisons within a group.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from musterbook.operators.ordering import (
    max_before,
    min_after,
    add_running_aggregates,
    sum_before,
)
from musterbook.operators.rows import union_by_name
from musterbook.operators.sequential import scan_in_order
from musterbook.scratch import checkpoint


def label_runs(
    intervals: DataFrame, group_cols: Sequence[str], tiebreak_col: str, max_gap: int
) -> DataFrame:
    """Group intervals into runs, starting a new run after a gap longer than ``max_gap``.

    Gaps are measured from the running maximum end. Adds ``run_start``, which identifies the run,
    and ``newly_covered``, the length not covered by any earlier interval.
    """
    run_start_sql = _run_start_sql(max_gap)
    windowed_df = add_running_aggregates(
        intervals,
        group_cols,
        ["span_start", tiebreak_col],
        {"reach": max_before("span_end")},
        {"run_start": max_before(run_start_sql)},
    )
    return windowed_df.selectExpr(
        *intervals.columns,
        f"coalesce({run_start_sql}, run_start) AS run_start",
        "greatest(0, span_end - greatest(span_start, reach)) AS newly_covered",
    )


def count_overlaps(
    intervals: DataFrame, group_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Add ``overlaps``, the number of other intervals in the group that overlap each interval.

    Counts the intervals that start before its end, minus those that end by its start, minus itself.
    """
    events = intervals.selectExpr(
        "*", "explode(array(true, false)) AS _opens"
    ).withColumn("_at", expr("IF(_opens, span_start, span_end)"))
    counts = {
        "_begun": sum_before("CAST(_opens AS int)"),
        "_ended": sum_before("CAST(NOT _opens AS int)"),
    }
    return (
        add_running_aggregates(
            events, group_cols, ["_at", "_opens", row_id], counts, row_id=[row_id]
        )
        .groupBy(*intervals.columns)
        .agg(expr("sum(IF(_opens, -_ended, _begun)) - 1").alias("overlaps"))
    )


def select_non_overlapping(
    intervals: DataFrame, group_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Flag the largest set of non-overlapping intervals per group, choosing earliest end first.

    Adds ``kept`` and, for rejected intervals, ``blocked_by``: the ``row_id`` of the last interval
    selected before them. Overlapping intervals are grouped into independent runs. Single-interval
    runs are selected directly, so only the remaining runs need a sequential scan.
    """
    windowed_df = add_running_aggregates(
        intervals,
        group_cols,
        ["span_start", row_id],
        {"reach": max_before("span_end"), "_next_start": min_after("span_start")},
        {"_run": max_before(_run_start_sql(max_gap=-1))},
        row_id=[row_id],
    )
    runs = checkpoint(
        windowed_df.selectExpr(
            *intervals.columns,
            f"coalesce({_run_start_sql(max_gap=-1)}, _run) AS _run",
            "coalesce(span_start < reach OR _next_start < span_end, false) AS _clashes",
        )
    )
    overlapping_df = _select_by_earliest_end(
        runs.filter("_clashes"), [*group_cols, "_run"], row_id
    )
    isolated_df = runs.filter("NOT _clashes").withColumn("kept", lit(True))
    return union_by_name(overlapping_df, isolated_df).drop("_run", "_clashes")


def _run_start_sql(max_gap: int) -> str:
    """Build SQL that returns ``span_start`` if the interval starts a run, otherwise null.

    Requires a ``reach`` column holding the maximum end of the preceding intervals.
    """
    return f"IF(reach IS NULL OR span_start > reach + {max_gap}, span_start, NULL)"


def _select_by_earliest_end(
    intervals: DataFrame, group_cols: Sequence[str], row_id: str
) -> DataFrame:
    """Apply greedy interval scheduling, adding ``kept`` and ``blocked_by``.

    The selected ends depend only on the latest start for each end, so the sequential scan reads
    one row per distinct end regardless of the group's size.
    """
    ends = intervals.groupBy(*group_cols, "span_end").agg(F.max("span_start"))
    selected_ends = scan_in_order(
        ends,
        group_cols,
        ["span_end"],
        _greedy_select_ends,
        "span_end bigint, _free_from bigint",
    )
    combined_df = union_by_name(
        intervals.withColumn("_is_span", lit(True)),
        checkpoint(selected_ends).withColumn("_is_span", lit(False)),
    )
    eligible_sql = """_is_span AND _turn.span_end = span_end
        AND (_turn._free_from IS NULL OR span_start >= _turn._free_from)"""
    # Bitwise NOT reverses the order, so max picks the first eligible interval with the latest end.
    priority_sql = (
        f"struct(span_end, ~span_start AS earliness, ~{row_id} AS inverted_id)"
    )
    windowed_df = add_running_aggregates(
        combined_df,
        group_cols,
        ["span_end", "_is_span", "span_start", row_id],
        {"_turn": max_before("IF(_is_span, NULL, struct(span_end, _free_from))")},
        {"_last_kept": max_before(f"IF({eligible_sql}, {priority_sql}, NULL)")},
    )
    return (
        windowed_df.filter("_is_span")
        .withColumn(
            "kept",
            expr(f"{eligible_sql} AND _last_kept.span_end IS DISTINCT FROM span_end"),
        )
        .selectExpr(
            *intervals.columns,
            "kept",
            "IF(kept, NULL, ~_last_kept.inverted_id) AS blocked_by",
        )
    )


def _greedy_select_ends(
    ends: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int | None]]:
    """Yield each selected end and its predecessor from sorted ``(end, latest_start)`` pairs."""
    previous_end = None
    for end, latest_start in ends:
        if previous_end is None or latest_start >= previous_end:
            yield end, previous_end
            previous_end = end
