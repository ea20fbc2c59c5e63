"""Moving waiting volunteers into open slots. Each slot is given once; nobody seated moves."""

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit

from musterbook.functions.times import MINUTES_PER_DAY, to_epoch_minutes
from musterbook.operators import seating
from musterbook.operators.cleaning import filter_valid_shift_keys
from musterbook.operators.ordering import (
    add_row_numbers,
    add_running_aggregates,
    sum_before,
)
from musterbook.operators.rows import join_ranges, union_by_name, sum_by
from musterbook.operators.sequential import scan_in_order
from musterbook.operators.skew import HotKeys, get_min_bucket_rows
from musterbook.schemas import VENUE_TASK_KEY, VENUE_DAY_KEY
from musterbook.scratch import checkpoint, stage_table

_ORIGIN_KEY = (*VENUE_DAY_KEY, "start_min")
# The open slots of one venue, day and start, whatever their task.
_POOL_KEY = (*VENUE_DAY_KEY, "new_start_min")
# A venue's day with more waiting signups than this many pieces is not left to one task.
_PIECES_PER_SCAN = 8


def reallocate_waitlist(
    signups: DataFrame, catalog: DataFrame, reach_minutes: int = 120
) -> DataFrame:
    """Serve waiting signups in export order with :func:`reallocate`."""
    waiting = seating.find_waitlisted_signups(signups, catalog).selectExpr(
        *_ORIGIN_KEY, "src_ord AS turn"
    )
    moves = reallocate(
        waiting, seating.find_open_shifts(signups, catalog), reach_minutes
    )
    return moves.selectExpr("turn AS src_ord", "new_start_min", "new_task_key")


def reallocate(
    waiting: DataFrame, openings: DataFrame, reach_minutes: int
) -> DataFrame:
    """Let each of ``waiting``, by its unique ``turn``, take one slot that is still open.

    It picks at its venue and day the nearest start within reach, then the earlier one, then the
    lowest task. ``openings`` has ``open_slots`` per shift key. Returns ``turn`` with
    ``new_start_min`` and ``new_task_key``, which are null if nothing was left.
    """
    waiting = checkpoint(waiting.select(*_ORIGIN_KEY, "turn"))
    openings = checkpoint(
        openings.selectExpr(
            *VENUE_DAY_KEY,
            "start_min AS new_start_min",
            "task_key AS new_task_key",
            "open_slots",
        )
    )
    pools = sum_by(_POOL_KEY, openings.drop("new_task_key"))

    stacked = add_running_aggregates(
        openings, _POOL_KEY, ["new_task_key"], {"before": sum_before("open_slots")}
    )
    tasks = stacked.selectExpr(
        "*", "before + 1 AS first_no", "before + open_slots AS last_no"
    )
    taken = join_ranges(
        _assign_pools(waiting, pools, reach_minutes), tasks, _POOL_KEY, "place"
    )
    return waiting.join(taken, "turn", "left").select(
        "turn", "new_start_min", "new_task_key"
    )


def _assign_pools(
    waiting: DataFrame, pools: DataFrame, reach_minutes: int
) -> DataFrame:
    """The pool, and the ``place`` in it, of every turn that gets a slot."""
    limit = _PIECES_PER_SCAN * get_min_bucket_rows(waiting.sparkSession)

    def crowded_days(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*VENUE_DAY_KEY)
            .count()
            .filter(f"count > {limit}")
            .drop("count")
        )

    if crowded_days(waiting).isEmpty():
        return _assign_pools_sequentially(waiting, pools, reach_minutes)

    near = (
        f"explode(sequence(start_min - {reach_minutes}, start_min + {reach_minutes}))"
    )
    origins = waiting.select(*_ORIGIN_KEY).distinct()
    options = stage_table(
        origins.selectExpr("*", f"{near} AS new_start_min").join(pools, [*_POOL_KEY])
    )
    # Once as many have come from one start as there are slots in its reach, all of those are gone.
    in_reach = sum_by(_ORIGIN_KEY, options.drop("new_start_min"))
    queued = add_row_numbers(waiting, ["turn"], _ORIGIN_KEY)
    hopeful = (
        HotKeys.of(waiting, _ORIGIN_KEY)
        .join(queued, in_reach)
        .filter("position <= open_slots")
    )
    hopeful = checkpoint(hopeful.select(*waiting.columns))

    crowded = crowded_days(hopeful)
    if crowded.isEmpty():
        return _assign_pools_sequentially(hopeful, pools, reach_minutes)
    busy = HotKeys.of(hopeful, VENUE_DAY_KEY)
    return union_by_name(
        _assign_pools_sequentially(
            busy.join(hopeful, crowded, "left_anti"), pools, reach_minutes
        ),
        _assign_pools_by_deferred_acceptance(
            checkpoint(busy.join(hopeful, crowded, "left_semi")), options
        ),
    )


def _assign_pools_sequentially(
    waiting: DataFrame, pools: DataFrame, reach_minutes: int
) -> DataFrame:
    """Play each venue's day through on one task. Pools have no turn, and so come first."""

    def play(rows: Iterator[tuple]) -> Iterator[tuple]:
        size, taken, options = {}, {}, {}
        for start, turn, open_slots in rows:
            if turn is None:
                size[start], taken[start] = open_slots, 0
                continue
            if start not in options:
                near = (pool for pool in size if abs(pool - start) <= reach_minutes)
                options[start] = deque(
                    sorted(near, key=lambda pool: (abs(pool - start), pool))
                )
            left = options[start]
            while left and taken[left[0]] == size[left[0]]:
                left.popleft()
            if left:
                taken[left[0]] += 1
                yield turn, left[0], taken[left[0]]

    rows = union_by_name(waiting, pools.withColumnRenamed("new_start_min", "start_min"))
    return scan_in_order(
        rows.select(*_ORIGIN_KEY, "turn", "open_slots"),
        VENUE_DAY_KEY,
        ["turn"],
        play,
        "turn bigint, new_start_min int, place bigint",
    )


def _assign_pools_by_deferred_acceptance(
    waiting: DataFrame, options: DataFrame
) -> DataFrame:
    """The same result for days too busy for one task, by deferred acceptance.

    Everybody applies to their best pool that has not closed by their turn. An oversubscribed pool
    closes at its first surplus turn, and all apply again. Each pass settles at least one more
    pool of every day, so passes are bounded by a day's start times and not by its volunteers.
    """
    busy = HotKeys.of(waiting, _ORIGIN_KEY)
    options = options.withColumn("closes_at", lit(None).cast("bigint"))
    by_preference = """sort_array(collect_list(struct(
        abs(new_start_min - start_min) AS distance, new_start_min, open_slots, closes_at)))"""
    best = "slice(filter(options, it -> it.closes_at IS NULL OR turn < it.closes_at), 1, 1)"
    while True:
        ranked = options.groupBy(*_ORIGIN_KEY).agg(expr(f"{by_preference} AS options"))
        applied = stage_table(
            busy.join(waiting, ranked).selectExpr(*waiting.columns, f"inline({best})")
        )
        placed = add_row_numbers(applied, ["turn"], _POOL_KEY, "place")
        closing = checkpoint(
            placed.filter("place = open_slots + 1").select(*_POOL_KEY, "turn")
        )
        if closing.isEmpty():
            return placed.select(*_POOL_KEY, "turn", "place")
        waiting = applied.select(*waiting.columns)
        options = stage_table(
            options.join(closing, list(_POOL_KEY), "left")
            .withColumn("closes_at", least("closes_at", "turn"))
            .drop("turn")
        )


def maximize_waitlist_placement(
    signups: DataFrame, catalog: DataFrame, reach_minutes: int = MINUTES_PER_DAY
) -> DataFrame:
    """Place the most waiting signups possible in open slots of their own post within reach.

    All reaches are equally wide, so serving the earliest need from the earliest usable slot is a
    maximum matching. It is found on counts, at most one row per post and start minute. Single
    signups are then tied to the moves by their seat.
    """
    start = to_epoch_minutes("shift_date", "start_min").alias("minute")
    uneven = seating.shift_fill_status(signups, catalog).filter("slots != signups")
    moves = checkpoint(
        _plan_moves(
            uneven.select(*VENUE_TASK_KEY, start, "slots", "signups"), reach_minutes
        )
    )
    waiting = seating.find_waitlisted_signups(signups, catalog).select(
        "src_ord", *VENUE_TASK_KEY, start, "seat"
    )
    placed = join_ranges(waiting, moves, [*VENUE_TASK_KEY, "minute"], "seat", "left")
    totals = moves.groupBy(*VENUE_TASK_KEY).agg(
        expr("sum(last_no - first_no + 1) AS placed_in_job")
    )
    busy = HotKeys.of(filter_valid_shift_keys(signups), VENUE_TASK_KEY, ["src_ord"])
    return busy.join(placed, totals, "left").selectExpr(
        "src_ord",
        *VENUE_TASK_KEY,
        f"date_from_unix_date(CAST(floor(new_minute / {MINUTES_PER_DAY}) AS int)) AS new_date",
        f"CAST(pmod(new_minute, {MINUTES_PER_DAY}) AS int) AS new_start_min",
        "coalesce(placed_in_job, 0) AS placed_in_job",
    )


def _plan_moves(uneven: DataFrame, reach_minutes: int) -> DataFrame:
    """Per post, which ranges of seats go from an overfull start minute to which new one."""

    def match(shifts: Iterator[tuple]) -> Iterator[tuple]:
        # Both queues hold a start minute and a range of seats: the surplus ones, or the empty ones.
        surplus, vacant = deque(), deque()
        for minute, slots, claims in shifts:
            for queue in (surplus, vacant):
                while queue and queue[0][0] < minute - reach_minutes:
                    queue.popleft()
            seats = range(min(slots, claims) + 1, max(slots, claims) + 1)
            (surplus if claims > slots else vacant).append((minute, seats))
            while surplus and vacant:
                (origin, people), (target, room) = surplus.popleft(), vacant.popleft()
                movers = people[: len(room)]
                yield origin, movers[0], movers[-1], target
                if still_waiting := people[len(movers) :]:
                    surplus.appendleft((origin, still_waiting))
                if still_empty := room[len(movers) :]:
                    vacant.appendleft((target, still_empty))

    schema = "minute bigint, first_no bigint, last_no bigint, new_minute bigint"
    return scan_in_order(uneven, VENUE_TASK_KEY, ["minute"], match, schema)
