"""Streaming jobs that use a static catalog: the coverage board, roster and full-shift alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.operators import cleaning, seating
from musterbook.operators.lookup import KeyFilter
from musterbook.operators.rows import union_by_name, sum_by
from musterbook.operators.skew import skew_join
from musterbook.operators.venues import VenueRules
from musterbook.schemas import SHIFT_KEY, VENUE_DAY_KEY
from musterbook.scratch import checkpoint, stage_table
from musterbook.sources.batch_tables import AppendTable, KeyedTable
from musterbook.streaming.job import StreamingJob

_KEY = list(SHIFT_KEY)
_KEY_SCHEMA = "shift_date date, start_min int, location_key string, task_key string"


class CoverageBoard(StreamingJob):
    """Track filled slots and waitlisted volunteers per day and venue.

    Per-shift counts are stored in a table. The board is updated incrementally from changes to
    those counts, so the cost scales with the batch size rather than the season's full history.
    """

    def __init__(self, folder: str, catalog: DataFrame, rules: VenueRules) -> None:
        super().__init__(folder)
        spark = catalog.sparkSession
        self._rules = rules
        self._capacity = stage_table(
            sum_by(SHIFT_KEY, seating.select_capacity(catalog))
        )
        self._shifts = KeyedTable(
            spark,
            f"{folder}/shifts",
            f"{_KEY_SCHEMA}, filled_slots bigint, waiting bigint",
            _KEY,
        )
        self._board = KeyedTable(
            spark,
            f"{folder}/board",
            """shift_date date, location_key string,
            filled_slots bigint, total_slots bigint, waiting bigint""",
            VENUE_DAY_KEY,
        )
        initial_counts = ("0 AS filled_slots", "slots AS total_slots", "0 AS waiting")
        self._board.seed(
            sum_by(
                VENUE_DAY_KEY,
                self._capacity.selectExpr(*VENUE_DAY_KEY, *initial_counts),
            )
        )

    def refine(self, export: DataFrame) -> DataFrame:
        return sum_by(
            SHIFT_KEY, seating.demand(cleaning.prepare_signups(export, self._rules))
        )

    def apply(self, df: DataFrame, batch: int) -> None:
        shift_filter = KeyFilter(df.select(*SHIFT_KEY))
        venue_day_filter = KeyFilter(df.select(*VENUE_DAY_KEY).distinct())
        previous = self._shifts.read(before=batch, matching=shift_filter)
        previous_demand = previous.selectExpr(
            *SHIFT_KEY, "filled_slots + waiting AS signups"
        )
        totals = sum_by(
            SHIFT_KEY, df, previous_demand, shift_filter.pick(self._capacity)
        )
        updated = checkpoint(seating.add_fill_counts(totals.filter("slots > 0")))
        board = sum_by(
            VENUE_DAY_KEY,
            self._board.read(before=batch, matching=venue_day_filter),
            updated.select(*VENUE_DAY_KEY, "filled_slots", "waiting"),
            previous.selectExpr(
                *VENUE_DAY_KEY, "-filled_slots AS filled_slots", "-waiting AS waiting"
            ),
        )
        self._shifts.upsert(updated, batch)
        self._board.upsert(board, batch)

    def result(self) -> DataFrame:
        return self._board.read().selectExpr(
            *VENUE_DAY_KEY,
            "filled_slots",
            "total_slots - filled_slots AS unfilled_slots",
            "total_slots",
            "waiting",
            "filled_slots / total_slots AS fill_ratio",
        )


class LiveRoster(StreamingJob):
    """Track slot assignments. A later signup with higher priority displaces an earlier one.

    A signup's rank never improves, so one that loses its slot does not need to be kept in state.
    """

    def __init__(self, folder: str, catalog: DataFrame, rules: VenueRules) -> None:
        super().__init__(folder)
        self._rules = rules
        self._ranges = stage_table(
            seating.compute_seat_ranges(catalog).select(
                *SHIFT_KEY, "src_ord", "first_no", "last_no"
            )
        )
        self._holders = KeyedTable(
            catalog.sparkSession,
            f"{folder}/holders",
            f"""{_KEY_SCHEMA}, seat bigint, shift_ord bigint, slot_no int,
            task string, first_name string, src_ord bigint""",
            [*SHIFT_KEY, "seat"],
        )

    def refine(self, export: DataFrame) -> DataFrame:
        signups = cleaning.filter_valid_shift_keys(
            cleaning.prepare_signups(export, self._rules)
        )
        return signups.select(*SHIFT_KEY, *seating.SEAT_ORDER)

    def apply(self, df: DataFrame, batch: int) -> None:
        shift_filter = KeyFilter(df.select(*SHIFT_KEY).distinct())
        assigned = self._holders.read(before=batch, matching=shift_filter)
        candidates = checkpoint(
            union_by_name(df, assigned.selectExpr(*df.columns, "seat AS old_seat"))
        )
        changed = seating.rank_within_shift(candidates).filter(
            "seat IS DISTINCT FROM old_seat"
        )
        self._holders.upsert(
            seating.map_seats_to_slots(changed, shift_filter.pick(self._ranges)), batch
        )

    def result(self) -> DataFrame:
        return self._holders.read().selectExpr(
            "shift_ord", "slot_no", "src_ord AS signup_ord", "first_name"
        )


class FullShiftAlerts(StreamingJob):
    """Emit one alert per shift, in the batch that fills its last slot."""

    def __init__(self, folder: str, catalog: DataFrame, rules: VenueRules) -> None:
        super().__init__(folder)
        spark = catalog.sparkSession
        self._rules = rules
        self._room = KeyedTable(
            spark, f"{folder}/room", f"{_KEY_SCHEMA}, slots bigint, free bigint", _KEY
        )
        capacity = sum_by(SHIFT_KEY, seating.select_capacity(catalog))
        self._room.seed(capacity.selectExpr("*", "slots AS free"))
        self.alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            f"{_KEY_SCHEMA}, slots bigint, filled_by bigint, filled_at timestamp",
        )

    def refine(self, export: DataFrame) -> DataFrame:
        signups = cleaning.filter_valid_shift_keys(
            cleaning.prepare_signups(export, self._rules)
        )
        return signups.select(*SHIFT_KEY, "src_ord", "signed_at")

    def apply(self, df: DataFrame, batch: int) -> None:
        demand = sum_by(SHIFT_KEY, seating.demand(df))
        capacity = self._room.read(
            before=batch, matching=KeyFilter(demand.select(*SHIFT_KEY))
        )
        open_shifts = checkpoint(demand.join(capacity.filter("free > 0"), _KEY))
        candidates = skew_join(
            df, open_shifts.filter("signups >= free"), _KEY, row_id=["src_ord"]
        )
        last_slot_signups = seating.rank_within_shift(candidates, ["src_ord"]).filter(
            "seat = free"
        )
        self.alerts.append(
            last_slot_signups.withColumnsRenamed(
                {"src_ord": "filled_by", "signed_at": "filled_at"}
            ),
            batch,
        )
        self._room.upsert(
            open_shifts.withColumn("free", expr("greatest(free - signups, 0)")), batch
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
