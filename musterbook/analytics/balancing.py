"""Build a conflict-free roster that balances workload across volunteers.

The standard roster assigns slots in first-name order. It allows overlapping assignments, gives
some people many slots and others none, and leaves slots open while nearby shifts have waitlists.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, year

from musterbook.functions.text import normalize
from musterbook.functions.times import to_epoch_minutes, duration_minutes
from musterbook.operators import intervals, seating
from musterbook.operators.catalog import filter_shifts_with_capacity
from musterbook.operators.cleaning import filter_valid_shift_keys
from musterbook.operators.lookup import bitmap_prefilter
from musterbook.operators.ordering import (
    add_group_ids,
    add_row_numbers,
    add_running_aggregates,
    sum_before,
    top_per_group,
)
from musterbook.operators.rows import join_ranges, union_by_name, sum_by
from musterbook.operators.skew import HotKeys, skew_join
from musterbook.schemas import PERSON_KEY, SHIFT_KEY, VENUE_DAY_KEY
from musterbook.scratch import checkpoint, stage_table

_START_KEY = [*VENUE_DAY_KEY, "start_min"]
_PERSON_DAY_KEY = ["person", "shift_date"]
_MINUTES_PER_DAY = 1440
_SPAN_DATE_SQL = (
    f"date_from_unix_date(CAST(floor(span_start / {_MINUTES_PER_DAY}) AS int))"
)
_SEATED_COLUMNS = ("src_ord", "person", "shift", "span_start", "span_end")
_ASSIGNMENT_COLUMNS = (*_SEATED_COLUMNS, "placement", "minutes_moved")


def build_balanced_roster(
    signups: DataFrame, catalog: DataFrame, max_move_minutes: int = 120
) -> DataFrame:
    """Return one row per slot, with its assignee and ``placement``: chosen, moved or open.

    ``signups`` must have an ``address`` column. The roster is built in four steps:

    1. Select the largest set of non-overlapping requests for each person.
    2. On oversubscribed shifts, prioritize people with the fewest hours from earlier signups in
       the same season.
    3. Rank people who share an email address or recruited one another as a single party. Only
       the last party assigned to a shift can be split.
    4. Move unassigned requests to open slots at the same venue and day that start within
       ``max_move_minutes`` and do not overlap the person's assignments. Repeat until no request
       can be moved.

    Intermediate steps use numeric surrogate keys for ``person`` and ``shift``.
    """
    shifts = checkpoint(
        add_row_numbers(checkpoint(_get_shift_spans(catalog)), SHIFT_KEY, name="shift")
    )
    valid_signups = checkpoint(
        filter_valid_shift_keys(signups).select(
            "src_ord",
            *PERSON_KEY,
            *SHIFT_KEY,
            "address",
            normalize("requester").alias("recruiter"),
        )
    )
    persons = valid_signups.select("src_ord", *PERSON_KEY)
    persons = checkpoint(add_group_ids(persons, PERSON_KEY, "src_ord", "person"))
    requests = checkpoint(
        skew_join(
            valid_signups.select("src_ord", *SHIFT_KEY),
            shifts,
            SHIFT_KEY,
            "left",
            ["src_ord"],
        )
        .selectExpr(
            "src_ord",
            "shift",
            "span_start",
            "minutes",
            f"IF(shift IS NULL, struct({', '.join(SHIFT_KEY)}), NULL) AS unlisted",
        )
        .join(persons.select("src_ord", "person"), "src_ord")
    )
    matched_requests = requests.filter("shift IS NOT NULL").selectExpr(
        "src_ord", "person", "shift", "span_start", "span_start + minutes AS span_end"
    )
    non_overlapping = intervals.select_non_overlapping(
        matched_requests, ["person"], "src_ord"
    ).filter("kept")
    accepted_requests = checkpoint(
        _assign_slots_fairly(
            checkpoint(non_overlapping.select(*_SEATED_COLUMNS)), shifts, valid_signups
        )
    )
    assignments = accepted_requests.selectExpr(
        "*", "'chosen' AS placement", "0 AS minutes_moved"
    )
    unassigned = checkpoint(
        _get_unassigned_requests(requests, accepted_requests, shifts)
    )
    assignments = _fill_open_slots(unassigned, assignments, shifts, max_move_minutes)

    assignees = HotKeys.of(assignments, ["person"], ["src_ord"]).join(
        add_row_numbers(
            assignments, ["placement", "src_ord"], ["shift"], "seat", row_id=["src_ord"]
        ),
        persons.filter("opens_group").select("person", *PERSON_KEY),
    )
    shift_ids = shifts.select(*SHIFT_KEY, "shift")
    catalog_with_ids = checkpoint(
        skew_join(
            filter_shifts_with_capacity(catalog),
            shift_ids,
            SHIFT_KEY,
            row_id=["src_ord"],
        )
    )
    return (
        seating.number_slots(catalog_with_ids)
        .join(assignees, ["shift", "seat"], "left")
        .selectExpr(
            "shift_ord",
            "slot_no",
            *SHIFT_KEY,
            "src_ord AS signup_ord",
            *PERSON_KEY,
            "coalesce(placement, 'open') AS placement",
            "minutes_moved",
        )
    )


def _get_shift_spans(catalog: DataFrame) -> DataFrame:
    """Return total slots and the longest span per shift key (one minute if none can be parsed)."""
    span_start = to_epoch_minutes("shift_date", "start_min")
    max_duration = coalesce(F.max(duration_minutes("start_min", "end_min")), lit(1))
    return (
        filter_shifts_with_capacity(catalog)
        .groupBy(*SHIFT_KEY)
        .agg(F.sum("spots").alias("slots"), max_duration.alias("minutes"))
        .withColumns(
            {"span_start": span_start, "span_end": span_start + col("minutes")}
        )
    )


def _assign_slots_fairly(
    requests: DataFrame, shifts: DataFrame, valid_signups: DataFrame
) -> DataFrame:
    """Return the requests that are assigned a slot. Only oversubscribed shifts need ranking."""
    shift_totals = sum_by(
        ["shift"],
        shifts.select("shift", "slots"),
        requests.selectExpr("shift", "1 AS asked"),
    )
    oversubscribed = checkpoint(
        shift_totals.filter("asked > slots").select("shift", "slots")
    )
    with_season = requests.withColumn("season", year(expr(_SPAN_DATE_SQL)))
    prior_load_agg = {"load": sum_before("span_end - span_start")}
    with_load = checkpoint(
        HotKeys.of(requests, ["shift"], ["src_ord"]).join(
            add_running_aggregates(
                with_season, ["person", "season"], ["src_ord"], prior_load_agg
            ),
            oversubscribed,
            "left",
        )
    )
    competing_requests = with_load.filter("slots IS NOT NULL")
    contacts = bitmap_prefilter(
        valid_signups.select("src_ord", "address", "recruiter"),
        competing_requests.select("src_ord"),
    )
    top_requests = _select_top_requests(
        checkpoint(competing_requests.drop("season").join(contacts, "src_ord"))
    )
    return union_by_name(
        with_load.filter("slots IS NULL").select(*_SEATED_COLUMNS),
        top_requests.select(*_SEATED_COLUMNS),
    )


def _select_top_requests(requests: DataFrame) -> DataFrame:
    with_recruiter = requests.filter("recruiter IS NOT NULL")
    recruiters_on_shift = bitmap_prefilter(
        requests.selectExpr(
            "shift", "address AS recruiter", "true AS together"
        ).dropna(),
        with_recruiter.select("shift", "recruiter"),
    )
    party_sql = (
        "coalesce(IF(together, recruiter, address), CAST(src_ord AS string)) AS party"
    )
    with_party = checkpoint(
        union_by_name(
            skew_join(
                with_recruiter,
                recruiters_on_shift.distinct(),
                ["shift", "recruiter"],
                "left",
            ),
            requests.filter("recruiter IS NULL"),
        ).selectExpr(*_SEATED_COLUMNS, "slots", "load", party_sql)
    )
    party_stats = with_party.groupBy("shift", "party").agg(
        avg("load").alias("party_load"), F.min("src_ord").alias("party_ord")
    )
    with_party_stats = checkpoint(
        skew_join(with_party, party_stats, ["shift", "party"]).drop("party")
    )
    order_by = ["party_load", "party_ord", "load", "src_ord"]
    return add_row_numbers(
        with_party_stats, order_by, ["shift"], "seat", row_id=["src_ord"]
    ).filter("seat <= slots")


def _get_unassigned_requests(
    requests: DataFrame, accepted_requests: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Return the first request per unassigned person and shift, including uncataloged shifts."""
    unmatched_groups = requests.filter("shift IS NULL").groupBy("person", "unlisted")
    rejected_requests = checkpoint(
        union_by_name(
            requests.filter("shift IS NOT NULL"),
            accepted_requests.selectExpr("person", "shift", "1 AS got"),
        )
        .groupBy("person", "shift")
        .agg(F.min("src_ord").alias("src_ord"), F.count("got").alias("got"))
        .filter("got = 0")
    )
    return union_by_name(
        skew_join(rejected_requests, shifts, ["shift"]),
        unmatched_groups.agg(F.min("src_ord").alias("src_ord")).select(
            "src_ord", "person", "unlisted.*"
        ),
    ).selectExpr(
        "src_ord",
        "person",
        *VENUE_DAY_KEY,
        "start_min AS asked_start",
        "shift AS asked",
    )


def _fill_open_slots(
    unassigned: DataFrame,
    assignments: DataFrame,
    shifts: DataFrame,
    max_move_minutes: int,
) -> DataFrame:
    """Add moves to ``assignments`` in bidding rounds until no request has a candidate slot.

    Each round fills at least one slot. Capacity only decreases and schedules only grow, so a
    request with no candidates can be dropped permanently and each round processes fewer rows.
    """
    hot_keys = [
        HotKeys.of(unassigned, keys, ["src_ord"])
        for keys in (VENUE_DAY_KEY, _PERSON_DAY_KEY)
    ]
    open_shifts = _subtract_taken_slots(shifts.drop("task_key", "minutes"), assignments)
    for iteration in count():
        candidates = _find_candidate_starts(
            unassigned, open_shifts, assignments, max_move_minutes, *hot_keys
        )
        # Widen the time-distance buckets each round so competing bids spread across start times.
        bucket_minutes = min(8**iteration, _MINUTES_PER_DAY)
        order_sql = f"abs(minutes_moved) div {bucket_minutes}, hash(src_ord, start_min), start_min"
        best_candidates = stage_table(
            _get_first_per_group(candidates, ["src_ord"], order_sql)
        )
        if best_candidates.isEmpty():
            return assignments
        bids = checkpoint(
            _get_first_per_group(
                best_candidates, _PERSON_DAY_KEY, "abs(minutes_moved), src_ord"
            )
        )
        open_shifts = checkpoint(
            bitmap_prefilter(open_shifts, best_candidates.select(*VENUE_DAY_KEY))
        )
        moves = checkpoint(_assign_slots_to_bidders(bids, open_shifts))
        assignments = union_by_name(assignments, moves)
        open_shifts = _subtract_taken_slots(open_shifts, moves)
        unassigned = best_candidates.join(moves, "src_ord", "left_anti").select(
            *unassigned.columns
        )


def _subtract_taken_slots(open_shifts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Subtract ``assignments`` from ``slots`` and return the shifts with remaining capacity."""
    with_counts = open_shifts.join(
        assignments.groupBy("shift").count(), "shift", "left"
    )
    remaining = with_counts.withColumn(
        "slots", expr("slots - coalesce(count, 0)")
    ).drop("count")
    return stage_table(remaining.filter("slots > 0"))


def _find_candidate_starts(
    unassigned: DataFrame,
    open_shifts: DataFrame,
    assignments: DataFrame,
    max_move_minutes: int,
    venue_hot_keys: HotKeys,
    person_hot_keys: HotKeys,
) -> DataFrame:
    """Pair each request with conflict-free open shift start times within ``max_move_minutes``.

    Both collected arrays are bounded: a day has at most 1,440 start times, and a person's shifts
    do not overlap.
    """
    start_times = (
        open_shifts.groupBy(*_START_KEY, "span_start")
        .agg(F.min("span_end").alias("soonest_end"))
        .groupBy(*VENUE_DAY_KEY)
        .agg(expr("collect_list(struct(start_min, span_start, soonest_end)) AS starts"))
    )
    adjacent_days_sql = (
        f"explode(sequence({_SPAN_DATE_SQL} - 1, {_SPAN_DATE_SQL} + 1)) AS shift_date"
    )
    busy_intervals = (
        bitmap_prefilter(
            assignments.selectExpr("*", adjacent_days_sql),
            unassigned.select(*_PERSON_DAY_KEY),
        )
        .groupBy(*_PERSON_DAY_KEY)
        .agg(
            expr("collect_list(struct(span_start, span_end)) AS busy"),
            expr("sum(span_end - span_start) AS load"),
        )
    )
    starts_in_range_sql = (
        f"filter(starts, it -> abs(it.start_min - asked_start) <= {max_move_minutes})"
    )
    free_until_sql = (
        "array_min(filter(busy, it -> it.span_end > span_start).span_start)"
    )
    return (
        venue_hot_keys.join(
            person_hot_keys.join(unassigned, busy_intervals, "left"), start_times
        )
        .selectExpr("*", f"inline({starts_in_range_sql})")
        .selectExpr(
            "*",
            f"{free_until_sql} AS free_until",
            "start_min - asked_start AS minutes_moved",
        )
        .filter("free_until IS NULL OR soonest_end <= free_until")
        .fillna(0, ["load"])
        .drop("starts", "busy", "soonest_end")
    )


def _assign_slots_to_bidders(bids: DataFrame, open_shifts: DataFrame) -> DataFrame:
    """Assign each start time's slots, shortest first, to bidders in ascending workload order."""
    ranked_bids = add_row_numbers(
        bids, ["load", "src_ord"], _START_KEY, "turn", row_id=["src_ord"]
    )
    slot_ranges = add_running_aggregates(
        open_shifts, _START_KEY, ["span_end", "shift"], {"before": sum_before("slots")}
    )
    slot_ranges = slot_ranges.selectExpr(
        *_START_KEY,
        "shift",
        "span_end",
        "before + 1 AS first_no",
        "before + slots AS last_no",
    )
    accepted_bids = stage_table(
        join_ranges(ranked_bids, slot_ranges, _START_KEY, "turn")
        .filter("free_until IS NULL OR span_end <= free_until")
        .withColumn("placement", expr("IF(shift = asked, 'chosen', 'moved')"))
        .select(*_ASSIGNMENT_COLUMNS, "shift_date")
    )
    # Each person has one bid per day, so only an overnight shift can overlap their other moves.
    previous_day_ends = accepted_bids.selectExpr(
        "person", "shift_date + 1 AS shift_date", "span_end AS busy_until"
    )
    return (
        accepted_bids.join(previous_day_ends, _PERSON_DAY_KEY, "left")
        .filter("busy_until IS NULL OR busy_until <= span_start")
        .select(*_ASSIGNMENT_COLUMNS)
    )


def _get_first_per_group(
    df: DataFrame, group_keys: list[str], order_sql: str
) -> DataFrame:
    return top_per_group(
        df, group_keys, [expr(f"struct({order_sql})")], 1, "_place"
    ).drop("_place")
