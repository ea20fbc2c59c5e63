"""Assign signups to slots, one-to-one within each shift.

Shifts are independent, so the n-th signup of a shift key takes its n-th slot. The functions below
are listed in order of increasing detail and cost; use the first one that meets your needs.

==========================  ======================================  ===========================
Function                    Returns                                 Shuffles signups
==========================  ======================================  ===========================
:func:`shift_fill_status`   filled slot count per shift             as partial counts
:func:`count_filled_slots`  filled slot count per catalog row       as partial counts
:func:`queue_signups`       seating status per signup               once
:func:`compute_slot_usage`  both of the previous two                once
:func:`assign_slots`        signup assigned to each slot            twice
==========================  ======================================  ===========================

All take the results of ``prepare_signups`` and ``prepare_catalog``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from musterbook.functions.text import title_case
from musterbook.operators.catalog import explode_slots, filter_shifts_with_capacity
from musterbook.operators.cleaning import filter_valid_shift_keys
from musterbook.operators.ordering import (
    min_before,
    add_row_numbers,
    add_running_aggregates,
    sum_before,
)
from musterbook.operators.rows import join_ranges, repeat_rows, union_by_name, sum_by
from musterbook.schemas import PERSON_KEY, SHIFT_KEY
from musterbook.scratch import checkpoint

# Priority within a shift is alphabetical, not first come, first served.
SEAT_ORDER = ("task", "first_name", "src_ord")
# Catalog rows that share a shift key pool their slots in this order.
SLOT_ORDER = ("location", "task", "src_ord")
# Signup columns required by :func:`compute_slot_usage`.
USAGE_COLUMNS = (*SHIFT_KEY, *PERSON_KEY, "src_ord", "task", "roster_location")

_ROW_ID = ("src_ord",)
_FILLED_SLOTS_SQL = "greatest(0, least(spots, demand - slots_before))"


def shift_fill_status(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return capacity, demand, filled and open slots, and waitlist size per shift key."""
    return add_fill_counts(sum_by(SHIFT_KEY, select_capacity(catalog), demand(signups)))


def find_open_shifts(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows of :func:`shift_fill_status` that have an open slot."""
    return shift_fill_status(signups, catalog).filter("open_slots > 0")


def select_capacity(catalog: DataFrame, output_col: str = "slots") -> DataFrame:
    """Select each catalog row's shift key and slot count for aggregation."""
    return filter_shifts_with_capacity(catalog).selectExpr(
        *SHIFT_KEY, f"spots AS {output_col}"
    )


def demand(signups: DataFrame, output_col: str = "signups") -> DataFrame:
    """Select each signup's shift key and a count of 1 for aggregation."""
    return filter_valid_shift_keys(signups).selectExpr(*SHIFT_KEY, f"1 AS {output_col}")


def add_fill_counts(totals: DataFrame) -> DataFrame:
    """Derive ``filled_slots``, ``open_slots`` and ``waiting`` from ``slots`` and ``signups``."""
    return totals.selectExpr(
        "*",
        "least(slots, signups) AS filled_slots",
        "greatest(slots - signups, 0) AS open_slots",
        "greatest(signups - slots, 0) AS waiting",
    )


def count_filled_slots(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog rows that have capacity, with their ``filled`` slot count."""
    # Sort each key's demand total before its catalog rows to avoid a join on a hot key.
    totals = checkpoint(sum_by(SHIFT_KEY, demand(signups))).withColumn(
        "listed", lit(False)
    )
    combined = union_by_name(
        filter_shifts_with_capacity(catalog).withColumn("listed", lit(True)), totals
    )
    aggregates = {"demand": sum_before("signups"), "slots_before": sum_before("spots")}
    return (
        add_running_aggregates(combined, SHIFT_KEY, ["listed", *SLOT_ORDER], aggregates)
        .filter("listed")
        .withColumn("filled", F.expr(_FILLED_SLOTS_SQL))
        .drop("listed", "signups", *aggregates)
    )


def add_cumulative_demand(
    signups: DataFrame,
    catalog: DataFrame,
    order: Sequence[str] = SEAT_ORDER,
    least: Mapping[str, str] | None = None,
    **sum_exprs: str,
) -> DataFrame:
    """Add the ``slots`` of each signup's shift and running sums over its preceding signups.

    ``sum_exprs`` maps new column names to the SQL expressions to sum. Capacity rows sort first
    within each shift, so one running sum propagates capacity to every signup without a join.
    ``least`` maps additional column names to SQL on catalog rows; each gets the per-shift minimum.
    """
    least = least or {}
    capacity_rows = filter_shifts_with_capacity(catalog).selectExpr(
        *SHIFT_KEY,
        "src_ord",
        "spots AS _spots",
        "false AS _in_line",
        *(f"{expr} AS {name}" for name, expr in least.items()),
    )
    combined = union_by_name(signups.withColumn("_in_line", lit(True)), capacity_rows)
    aggregates = {
        name: sum_before(f"IF(_in_line, {expr}, 0)") for name, expr in sum_exprs.items()
    }
    aggregates["slots"] = sum_before("_spots")
    aggregates.update({name: min_before(name) for name in least})
    cumulative = add_running_aggregates(
        combined, SHIFT_KEY, ["_in_line", *order], aggregates, row_id=_ROW_ID
    )
    return cumulative.filter("_in_line").drop("_in_line", "_spots")


def queue_signups(
    signups: DataFrame,
    catalog: DataFrame,
    order: Sequence[str] = SEAT_ORDER,
    least: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``slots``, ``seat`` and ``seated``. Signups with no shift key are kept, never seated."""
    return (
        add_cumulative_demand(signups, catalog, order, least, ahead="1")
        .selectExpr("*", "ahead + 1 AS seat", "ahead < slots AS seated")
        .drop("ahead")
    )


def queue_for_slots(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extend :func:`queue_signups` with the shift's ``first_row`` and its ``first_spots``."""
    min_exprs = {"_first": f"struct({', '.join(SLOT_ORDER)}, spots)"}
    return (
        queue_signups(signups, catalog, least=min_exprs)
        .selectExpr("*", "_first.src_ord AS first_row", "_first.spots AS first_spots")
        .drop("_first")
    )


def assign_first_row_slots(queue: DataFrame) -> DataFrame:
    """Fill each shift's first catalog row from :func:`queue_for_slots`, without a shuffle."""
    return queue.filter("seat <= first_spots").selectExpr(
        "*", "first_row AS shift_ord", "CAST(seat AS int) AS slot_no"
    )


def assign_later_row_slots(queue: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign slots to the remaining seated signups, for shifts with multiple catalog rows."""
    return map_seats_to_slots(
        queue.filter("seated AND seat > first_spots"), compute_seat_ranges(catalog)
    )


def unfilled_slots(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per unfilled slot. Filled slots are never exploded."""
    open_counts = count_filled_slots(signups, catalog).withColumn(
        "_open", F.expr("spots - filled")
    )
    return (
        repeat_rows(_with_roster_location(open_counts), "_open", "slot_no", _ROW_ID)
        .withColumn("slot_no", F.expr("CAST(filled + slot_no AS int)"))
        .withColumnRenamed("src_ord", "shift_ord")
        .drop("_open", "filled")
    )


def find_waitlisted_signups(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return signups that have a valid shift key but no available slot."""
    return queue_signups(filter_valid_shift_keys(signups), catalog).filter("NOT seated")


def compute_slot_usage(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a compact roster for aggregation, without exploding or joining slots.

    There is a row per seated signup, with its person key and ``filled_slots`` 1, and a row per
    catalog row with capacity, with its ``spots`` and ``open_slots``. ``location`` is in title case.
    """
    signup_rows = filter_valid_shift_keys(signups).select(*USAGE_COLUMNS)
    catalog_rows = _with_roster_location(filter_shifts_with_capacity(catalog)).select(
        *SHIFT_KEY, *SLOT_ORDER, "roster_location", "end_min", "spots"
    )
    # A second copy of the catalog rows sorts after the signups to pick up the total demand.
    combined = union_by_name(signup_rows, catalog_rows).withColumn(
        "listed", F.expr("spots IS NOT NULL")
    )
    order = ("listed", "location", *SEAT_ORDER)
    return (
        add_cumulative_demand(
            combined, catalog, order, demand="IF(listed, 0, 1)", slots_before="spots"
        )
        .filter("listed OR demand < slots")
        .selectExpr(
            *SHIFT_KEY,
            *PERSON_KEY,
            "roster_location AS location",
            "end_min",
            "spots",
            "IF(listed, 0, 1) AS filled_slots",
            f"IF(listed, spots - {_FILLED_SLOTS_SQL}, 0) AS open_slots",
        )
    )


def rank_within_shift(
    signups: DataFrame, order: Sequence[str] = SEAT_ORDER
) -> DataFrame:
    """Add ``seat``, the 1-based row number of each signup within its shift key."""
    return add_row_numbers(
        filter_valid_shift_keys(signups), order, SHIFT_KEY, "seat", row_id=_ROW_ID
    )


def compute_seat_ranges(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with capacity and their seat range, ``first_no`` to ``last_no``."""
    aggregates = {"slots_before": sum_before("spots")}
    return (
        add_running_aggregates(
            filter_shifts_with_capacity(catalog),
            SHIFT_KEY,
            SLOT_ORDER,
            aggregates,
            row_id=_ROW_ID,
        )
        .selectExpr(
            "*", "slots_before + 1 AS first_no", "slots_before + spots AS last_no"
        )
        .drop("slots_before")
    )


def map_seats_to_slots(
    ranked: DataFrame, ranges: DataFrame, how: str = "inner"
) -> DataFrame:
    """Range-join ``seat`` to :func:`compute_seat_ranges` to add ``shift_ord`` and ``slot_no``."""
    bounds = ranges.selectExpr(
        *SHIFT_KEY, "src_ord AS shift_ord", "first_no", "last_no"
    )
    return (
        join_ranges(ranked, bounds, SHIFT_KEY, "seat", how)
        .withColumn("slot_no", F.expr("CAST(seat - first_no + 1 AS int)"))
        .drop("first_no", "last_no")
    )


def number_slots(catalog: DataFrame) -> DataFrame:
    """Return one row per slot with its ``seat`` number. Rows are ranked before being exploded."""
    return (
        explode_slots(_with_roster_location(compute_seat_ranges(catalog)))
        .withColumn("seat", F.expr("first_no + slot_no - 1"))
        .drop("first_no", "last_no")
    )


def assign_seats(
    signups: DataFrame, catalog: DataFrame, order: Sequence[str] = SEAT_ORDER
) -> DataFrame:
    """Return signups that have a shift key, with their ``seat`` and assigned slot, if any."""
    return map_seats_to_slots(
        rank_within_shift(signups, order), compute_seat_ranges(catalog), "left"
    )


def assign_slots(
    signups: DataFrame, catalog: DataFrame, order: Sequence[str] = SEAT_ORDER
) -> DataFrame:
    """Build the roster: exactly one row per slot, with the assigned ``signup_ord`` or null.

    Task, location and end time come from the signup for filled slots, otherwise from the catalog.
    """
    return join_signups_to_slots(rank_within_shift(signups, order), catalog)


def join_signups_to_slots(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the :func:`assign_slots` roster from signups that already have a ``seat``.

    The join key (shift key and seat) is unique on both sides, so the join cannot be skewed.
    """
    signup_rows = ranked.selectExpr(
        *SHIFT_KEY,
        *PERSON_KEY,
        "seat",
        "shirt_size",
        "src_ord AS signup_ord",
        "struct(task, roster_location, end_min) AS own",
    )
    return (
        number_slots(catalog)
        .join(signup_rows, [*SHIFT_KEY, "seat"], "left")
        .selectExpr(
            "shift_ord",
            "slot_no",
            "signup_ord",
            *SHIFT_KEY,
            "IF(signup_ord IS NULL, task, own.task) AS task",
            "IF(signup_ord IS NULL, roster_location, own.roster_location) AS location",
            "IF(signup_ord IS NULL, end_min, own.end_min) AS end_min",
            "IF(signup_ord IS NULL, website_updated, NULL) AS website_updated",
            *PERSON_KEY,
            "shirt_size",
            "IF(signup_ord IS NULL, 0, 1) AS filled_slots",
            "IF(signup_ord IS NULL, 1, 0) AS open_slots",
        )
    )


def title_case_location(df: DataFrame) -> DataFrame:
    """Normalize ``location`` to title case so that case variants are grouped together."""
    return df.withColumn("location", title_case("location"))


def _with_roster_location(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("roster_location", title_case("location"))
