"""Reports for coordinators. Reports with a ``position`` column are sorted by it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from musterbook.functions.times import format_timestamp
from musterbook.operators import cleaning, people, seating, sorting
from musterbook.operators.catalog import explode_slots, filter_shifts_with_capacity
from musterbook.operators.ordering import add_row_numbers
from musterbook.operators.rows import repartition_across_cores, union_by_name
from musterbook.operators.venues import VenueRules
from musterbook.schemas import PERSON_KEY, SHIFT_KEY
from musterbook.scratch import materialize_concurrently, checkpoint
from musterbook.session import lent_settings

# Columns of the signup log and check-in roster, and the subsets used for printing.
LOG_COLUMNS = (
    "event",
    "task",
    "description",
    "location",
    "quantity",
    "shift_date",
    "start_time",
    "end_time",
    "hours",
    "person_id",
    "email",
    "who",
    "first_name",
    "last_name",
    "spots_claimed",
    "assigners",
    "requester",
    "comment",
    "phone",
    "shirt_size",
    "signup_date",
    "signup_time",
)
LOG_VISIBLE_COLUMNS = (
    "task",
    "location",
    "shift_date",
    "start_time",
    "end_time",
    "email",
    "first_name",
    "last_name",
    "comment",
    "phone",
    "shirt_size",
    "signup_date",
    "signup_time",
)
ROSTER_COLUMNS = (
    "shift_ord",
    "slot_no",
    "signup_ord",
    *LOG_COLUMNS,
    "duration_hours",
    "website_updated",
)
ROSTER_VISIBLE_COLUMNS = (
    "task",
    "location",
    "shift_date",
    "start_time",
    "end_time",
    "first_name",
    "last_name",
    "shirt_size",
)

# Columns are ordered from most to least repetitive across adjacent rows, for best compression.
_SHIFT_COLUMNS = (*SHIFT_KEY, "task", "location", "roster_location", "end_min")
_DETAIL_COLUMNS = (
    "description",
    "quantity",
    "hours",
    "spots_claimed",
    "assigners",
    "signup_date",
    "signup_time",
    "phone",
    "requester",
    "comment",
)
_PERSON_COLUMNS = ("shirt_size", "first_name", "last_name", "who", "email")
# Signups are about 15x larger in memory than in Parquet.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}
_WORKLOAD_MEASURES = ("first_ord", "hours_worked", "num_shifts", "comments")
_SLOT_KEY = ("shift_ord", "slot_no")
_WITHIN_SHIFT_ORDER = ("task", "first_name", "signup_ord", *_SLOT_KEY)


def prepare_for_reports(
    export: DataFrame, rules: VenueRules, *extra_cols: Column
) -> DataFrame:
    """Clean signups and add their shift key. Stage the result once, since ranking rereads it.

    ``extra_cols`` are evaluated on the raw rows, before cleaning.
    """
    repartitioned_df = repartition_across_cores(export, ["src_ord"]).select(
        "*", *extra_cols
    )
    signups = cleaning.prepare_signups(repartitioned_df, rules)
    return signups.drop("signed_at", "season", "signup_raw", "checkin_raw")


def stage_signups(signups: DataFrame) -> DataFrame:
    """Checkpoint the output of :func:`prepare_for_reports` in partitions that fit shuffle buffers.

    Rows are clustered by task so that repeated text compresses well in every shuffle.
    """
    columns = dict.fromkeys(
        [*_SHIFT_COLUMNS, *_DETAIL_COLUMNS, *_PERSON_COLUMNS, *signups.columns]
    )
    reordered_df = signups.select(*columns)
    with lent_settings(signups.sparkSession, _SMALL_SPLIT_SETTINGS):
        return checkpoint(
            reordered_df.sortWithinPartitions("task", "shift_date", "start_min")
        )


def project_signups(signups: DataFrame, event: str) -> DataFrame:
    """Project signups to the log schema, unsorted and without the two raw timestamps."""
    return cleaning.format_shift_times(
        _with_event_and_person_id(signups, event)
    ).select(*LOG_COLUMNS)


def signup_log(signups: DataFrame, event: str, visible_only: bool = False) -> DataFrame:
    """Return all claimed signups in signup order."""
    log_df = cleaning.format_shift_times(
        _with_event_and_person_id(sorting.sort_by_signup(signups), event)
    )
    return log_df.select(
        "position",
        *(LOG_VISIBLE_COLUMNS if visible_only else ("src_ord", *LOG_COLUMNS)),
    )


def build_slot_list(catalog: DataFrame) -> DataFrame:
    """Return one row per unit of shift capacity, in schedule order."""
    slots = sorting.sort_slots(explode_slots(filter_shifts_with_capacity(catalog)))
    return cleaning.shift_duration(cleaning.format_shift_times(slots)).select(
        "position",
        *_SLOT_KEY,
        "task",
        "location",
        "shift_date",
        "start_time",
        "end_time",
        "duration_hours",
        "website_updated",
    )


def settle_queue(
    signups: DataFrame, catalog: DataFrame, details: bool = True
) -> DataFrame:
    """Rank signups once and checkpoint the columns needed by the roster and unmatched report.

    ``details`` includes the columns shown only in the full roster, avoiding a later join.
    """
    projected_df = signups.select(
        *_SHIFT_COLUMNS,
        *(_DETAIL_COLUMNS if details else ()),
        *_PERSON_COLUMNS,
        "src_ord",
    )
    return checkpoint(seating.queue_for_slots(projected_df, catalog))


def build_roster(queue: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one row per slot from the output of :func:`settle_queue`.

    Task, location and end time come from the signup for filled slots and the catalog for open ones.
    """
    shift_exprs = (
        "shift_date",
        "start_min",
        "task",
        "roster_location AS location",
        "end_min",
    )
    signup_exprs = (
        *(name for name in _DETAIL_COLUMNS if name in queue.columns),
        *_PERSON_COLUMNS,
        "src_ord AS signup_ord",
    )
    filled_exprs = (
        *shift_exprs,
        *signup_exprs,
        *_SLOT_KEY,
        "1 AS filled_slots",
        "0 AS open_slots",
    )
    open_exprs = (
        *shift_exprs,
        *_SLOT_KEY,
        "website_updated",
        "0 AS filled_slots",
        "1 AS open_slots",
    )
    remaining_slot_dfs = materialize_concurrently(
        checkpoint,
        seating.assign_later_row_slots(queue, catalog).selectExpr(*filled_exprs),
        seating.unfilled_slots(queue, catalog).selectExpr(*open_exprs),
    )
    return union_by_name(
        seating.assign_first_row_slots(queue).selectExpr(*filled_exprs),
        *remaining_slot_dfs,
    )


def union_filled_and_open(roster: DataFrame, event: str) -> DataFrame:
    """Add ``event`` and ``person_id`` to filled slots, leaving them null for open slots."""
    return _with_event_and_person_id(roster, event).withColumns(
        {
            name: expr(f"IF(signup_ord IS NULL, NULL, {name})")
            for name in ("event", "person_id")
        }
    )


def checkin_roster(
    roster: DataFrame, event: str, visible_only: bool = False
) -> DataFrame:
    """Return each slot from :func:`build_roster` with its volunteer, in schedule order."""
    order_cols = ["shift_date", "start_min", "location", *_WITHIN_SHIFT_ORDER]
    # Derive IDs after the shuffle because they do not compress.
    sorted_df = union_filled_and_open(
        add_row_numbers(roster, order_cols, row_id=_SLOT_KEY), event
    )
    return cleaning.shift_duration(cleaning.format_shift_times(sorted_df)).select(
        "position", *(ROSTER_VISIBLE_COLUMNS if visible_only else ROSTER_COLUMNS)
    )


def build_venue_sheets(roster: DataFrame) -> DataFrame:
    """Return the printable roster with line numbers per location and no contact details."""
    order_cols = ["shift_date", "start_min", *_WITHIN_SHIFT_ORDER]
    numbered_df = add_row_numbers(
        roster, order_cols, ["location"], "line_no", row_id=_SLOT_KEY
    )
    return cleaning.format_shift_times(numbered_df).select(
        "line_no", *ROSTER_VISIBLE_COLUMNS
    )


def unmatched_signups(queue: DataFrame) -> DataFrame:
    """Return signups with no slot because the shift is unparseable, not offered, or full."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in SHIFT_KEY)
    return cleaning.format_shift_times(queue.filter("NOT seated")).selectExpr(
        "src_ord",
        f"""CASE WHEN {has_null_key} THEN 'no_key' WHEN slots = 0 THEN 'no_slots' ELSE 'full' END
            AS reason""",
        "task",
        "location",
        "shift_date",
        "start_time",
        "email",
        "first_name",
        "last_name",
    )


def build_person_totals(signups: DataFrame) -> DataFrame:
    """Compute and checkpoint the per-person aggregates shared by all person-level reports.

    Each row includes the ``SIGNUP_ORDER`` columns of the person's earliest signup, so the result
    can be passed to :func:`contact_list` in place of the individual signups.
    """
    person_totals = people.aggregate_per_person(
        signups, *_WORKLOAD_MEASURES, "shirt_sizes", "first_signup"
    )
    first_signup_cols = (f"first_signup.{name}" for name in people.SIGNUP_ORDER)
    return checkpoint(
        person_totals.select(
            *PERSON_KEY, *_WORKLOAD_MEASURES, "shirt_sizes", *first_signup_cols
        )
    )


def workload_report(signups: DataFrame) -> DataFrame:
    """Return each person's hours, shifts and comments, sorted by hours descending."""
    person_totals = people.aggregate_per_person(signups, *_WORKLOAD_MEASURES)
    return rank_workloads(
        checkpoint(person_totals.select("first_name", "last_name", *_WORKLOAD_MEASURES))
    )


def rank_workloads(person_totals: DataFrame) -> DataFrame:
    """Compute :func:`workload_report` from the output of :func:`build_person_totals`."""
    columns = ("first_ord", "first_name", "last_name", *_WORKLOAD_MEASURES[1:])
    return sorting.sort_by_hours(person_totals.select(*columns)).select(
        "position", *columns
    )


def contact_list(signups: DataFrame) -> DataFrame:
    """Return one row per email, ordered by first signup."""
    contacts = checkpoint(people.first_signup_per_email(signups))
    return add_row_numbers(contacts, people.SIGNUP_ORDER, row_id=["src_ord"]).select(
        "position", "first_name", "last_name", "signup_date", "signup_time", "email"
    )


def stamp_last_updated(statistics: DataFrame, run_time: datetime) -> DataFrame:
    """Add a ``last_updated`` column with the formatted ``run_time``."""
    return statistics.withColumn("last_updated", lit(format_timestamp(run_time)))


def _with_event_and_person_id(signups: DataFrame, event: str) -> DataFrame:
    return cleaning.derive_person_id(cleaning.tag_event(signups, event))
