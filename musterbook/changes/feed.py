"""Change feed processing that tolerates late, duplicate and out-of-order events.

For each signup, the valid change with the latest ``changed_at`` applies, with ties broken by the
highest ``change_id``. An upsert contains the full new row; a cancel deletes the row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from musterbook.operators import cleaning, seating
from musterbook.operators.ordering import (
    min_after,
    add_running_aggregates,
    sum_before,
    top_per_group,
)
from musterbook.operators.rows import union_by_name
from musterbook.operators.venues import VenueRules
from musterbook.schemas import SHIFT_KEY, SIGNUPS
from musterbook.scratch import checkpoint

_INVALID_REASON_SQL = """CASE
    WHEN src_ord IS NULL THEN 'no_signup'
    WHEN changed_at IS NULL THEN 'no_time'
    WHEN change_kind IS NULL OR change_kind NOT IN ('upsert', 'cancel') THEN 'unknown_kind' END"""
_HISTORY_COLUMNS = (
    "task",
    "shift_date",
    "start_time",
    "who",
    "email",
    "hours",
    "shirt_size",
)


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return upserts and cancels with a non-null ``src_ord`` and ``changed_at``."""
    return changes.filter(f"{_INVALID_REASON_SQL} IS NULL")


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return changes that fail validation, with a ``reason`` column."""
    return changes.selectExpr("*", f"{_INVALID_REASON_SQL} AS reason").filter(
        "reason IS NOT NULL"
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each signup in the feed."""
    newest_first = [desc("changed_at"), desc("change_id")]
    return top_per_group(
        get_valid_changes(changes), ["src_ord"], newest_first, 1, "_place"
    ).drop("_place")


def get_upserted_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the upserts in ``latest_changes``, projected to the export schema."""
    return latest_changes.filter("change_kind = 'upsert'").select(*SIGNUPS.names)


def apply_changes(export: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the latest upserts and cancels into the export."""
    return union_by_name(
        export.join(latest_changes, "src_ord", "left_anti"),
        get_upserted_rows(latest_changes),
    )


def get_affected_shifts(
    export: DataFrame, latest_changes: DataFrame, rules: VenueRules
) -> DataFrame:
    """Return the distinct old and new shift keys of changed rows, including unclaimed rows."""
    changed_rows = union_by_name(
        export.join(latest_changes, "src_ord", "left_semi"),
        get_upserted_rows(latest_changes),
    )
    keyed_rows = cleaning.build_match_key(
        cleaning.parse_shift_times(changed_rows), rules
    )
    return cleaning.filter_valid_shift_keys(keyed_rows).select(*SHIFT_KEY).distinct()


def signup_history(export: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a validity interval for each signup version.

    The exported row is the first version, and each upsert adds one. Any later change, including
    a cancel, closes the previous version.
    """
    deduplicated_changes = (
        get_valid_changes(changes)
        .select("src_ord", "change_id", "changed_at", "change_kind", *_HISTORY_COLUMNS)
        .distinct()
    )
    events = union_by_name(
        export.select("src_ord", *_HISTORY_COLUMNS), deduplicated_changes
    ).selectExpr(
        "*",
        "change_id IS NOT NULL AS from_feed",
        "change_kind IS DISTINCT FROM 'cancel' AS is_version",
    )
    running_aggregates = {
        "earlier_versions": sum_before("CAST(is_version AS int)"),
        "valid_to": min_after("changed_at"),
    }
    return (
        add_running_aggregates(
            events,
            ["src_ord"],
            ["from_feed", "changed_at", "change_id"],
            running_aggregates,
        )
        .filter("is_version")
        .selectExpr(
            "src_ord",
            "CAST(earlier_versions + 1 AS int) AS version_no",
            "change_id",
            "changed_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            *_HISTORY_COLUMNS,
        )
    )


def roster_displacements(
    export: DataFrame, changes: DataFrame, catalog: DataFrame, rules: VenueRules
) -> DataFrame:
    """Find signups whose seating status changes, through their own change or another signup's.

    Old and new rows are unioned into one queue with two running counts, so the before and after
    assignments share a shuffle.
    """
    latest_changes = checkpoint(get_latest_changes(changes))
    old_rows = export.join(
        latest_changes.selectExpr("src_ord", "true AS own"), "src_ord", "left"
    ).selectExpr("*", "true AS in_before", "own IS NULL AS in_after")
    new_rows = get_upserted_rows(latest_changes).selectExpr(
        "*", "true AS own", "false AS in_before", "true AS in_after"
    )
    queued_signups = seating.add_cumulative_demand(
        cleaning.prepare_signups(union_by_name(old_rows, new_rows), rules),
        catalog,
        ahead_before="CAST(in_before AS int)",
        ahead_after="CAST(in_after AS int)",
    )
    status_exprs = (
        f"IF(in_{phase}, IF(ahead_{phase} < slots, 'seated', 'unmatched'), NULL) AS status_{phase}"
        for phase in ("before", "after")
    )
    return (
        queued_signups.selectExpr("src_ord", "own", "email", "in_after", *status_exprs)
        .filter("status_before IS DISTINCT FROM status_after")
        .groupBy("src_ord")
        .agg(
            expr("coalesce(max(status_before), 'absent') AS status_before"),
            expr("coalesce(max(status_after), 'absent') AS status_after"),
            expr("count(own) > 0 AS own_change"),
            expr("max_by(email, in_after) AS email"),
        )
        .filter("status_before != status_after")
    )
