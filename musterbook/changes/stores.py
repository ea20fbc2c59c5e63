"""Signup and roster tables that are updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from musterbook.changes import feed
from musterbook.operators import cleaning, seating
from musterbook.operators.catalog import filter_shifts_with_capacity
from musterbook.operators.lookup import KeyFilter
from musterbook.operators.venues import VenueRules
from musterbook.schemas import SHIFT_KEY, SIGNUP_CHANGES, SIGNUP_HEADERS
from musterbook.scratch import checkpoint
from musterbook.sources.batch_tables import AppendTable, KeyedTable


class SignupStore:
    """The current state of the signup export, maintained from the change feed.

    Each row records the last change applied to it, and cancelled rows are kept as tombstones, so
    that stale, late-arriving upserts can be detected and ignored.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._rows = KeyedTable(
            spark, f"{base_dir}/signups", SIGNUP_CHANGES, ["src_ord"]
        )
        self._quarantine = AppendTable(
            spark, f"{base_dir}/quarantine", f"{SIGNUP_CHANGES.toDDL()}, reason string"
        )

    def seed(self, export: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already seeded."""
        metadata_exprs = (
            "NULL AS change_id",
            "NULL AS changed_at",
            "'upsert' AS change_kind",
        )
        self._rows.seed(export.selectExpr("*", *metadata_exprs))

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Apply a batch of changes idempotently.

        Returns the applied changes, each with the row it replaced as ``previous``. Streaming jobs
        pass their ``batch_id`` so that a replay returns the same result as the first attempt.
        """
        batch_id = batch_id or max(
            self._rows.next_batch(), self._quarantine.next_batch()
        )
        latest_changes = checkpoint(feed.get_latest_changes(changes))
        existing = self._rows.read(
            before=batch_id, matching=KeyFilter(latest_changes.select("src_ord"))
        )
        previous = existing.selectExpr("src_ord", "struct(*) AS previous")
        is_newer = """previous.change_id IS NULL
            OR (changed_at, change_id) > (previous.changed_at, previous.change_id)"""
        applied = checkpoint(
            latest_changes.join(previous, "src_ord", "left").filter(is_newer)
        )
        self._quarantine.append(feed.get_invalid_changes(changes), batch_id)
        self._rows.upsert(applied, batch_id)
        return applied

    def read(self) -> DataFrame:
        """Return the raw active rows. ``last_change_id`` is null for rows never changed."""
        current = self._rows.read().filter("change_kind = 'upsert'")
        return current.selectExpr(
            "src_ord", "change_id AS last_change_id", *SIGNUP_HEADERS
        )

    def quarantined(self) -> DataFrame:
        """Return the distinct invalid changes, each with its rejection ``reason``."""
        return self._quarantine.read().distinct()


class RosterStore:
    """Slot assignments for a static catalog, updated incrementally per shift."""

    def __init__(self, base_dir: str, catalog: DataFrame, rules: VenueRules) -> None:
        self._catalog = catalog
        self._rules = rules
        self._slots = KeyedTable(
            catalog.sparkSession,
            f"{base_dir}/roster",
            "shift_ord bigint, slot_no int, signup_ord bigint, refreshed boolean",
            ["shift_ord", "slot_no"],
        )

    def seed(self, export: DataFrame) -> None:
        """Assign slots for the full export, unless the table is already seeded."""
        if not self._slots.seeded:
            signups = cleaning.prepare_signups(export, self._rules)
            roster = seating.assign_slots(signups, self._catalog)
            self._slots.seed(roster.withColumn("refreshed", lit(False)))

    def refresh(self, export: DataFrame, changes: DataFrame) -> None:
        """Reassign the shifts affected by ``changes``. ``export`` is the snapshot before them.

        Each affected shift is fully recomputed, because a new signup can displace an existing one.
        """
        latest_changes = checkpoint(feed.get_latest_changes(changes))
        affected_shifts = KeyFilter(
            checkpoint(feed.get_affected_shifts(export, latest_changes, self._rules))
        )
        signups = cleaning.prepare_signups(
            feed.apply_changes(export, latest_changes), self._rules
        )
        candidates = cleaning.filter_valid_shift_keys(signups).select(
            *SHIFT_KEY, *seating.SEAT_ORDER
        )
        candidates, catalog = (
            checkpoint(affected_shifts.pick(df, ["src_ord"]))
            for df in (candidates, filter_shifts_with_capacity(self._catalog))
        )
        ranked = seating.rank_within_shift(candidates).withColumnRenamed(
            "src_ord", "signup_ord"
        )
        roster = seating.number_slots(catalog).join(
            ranked, [*SHIFT_KEY, "seat"], "left"
        )
        self._slots.upsert(
            roster.withColumn("refreshed", lit(True)), self._slots.next_batch()
        )

    def read(self) -> DataFrame:
        """Return one row per slot. ``refreshed`` flags the shifts that have been recomputed."""
        return self._slots.read()
