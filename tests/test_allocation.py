"""Test greedy and optimal allocations against pure-Python reference implementations."""

from collections import Counter
from datetime import datetime, time, timedelta

from musterbook.operators import intervals
from musterbook.operators.sequential import scan_in_order
from musterbook.plans.staffing import queries
from musterbook.plans.volunteers.queries import conflict_free_schedule
from musterbook.schemas import PERSON_KEY, VENUE_TASK_KEY, SHIFT_KEY, VENUE_DAY_KEY
from tests.compare import assert_same_rows, fetch_reference_rows, records, values
from tests.samples import format_time, shift, signup

WAITLIST_SQL = "SELECT * FROM claimed WHERE has_key AND NOT seated ORDER BY src_ord"
OPEN_SLOTS_SQL = "SELECT * FROM roster WHERE NOT filled"


def part(row, columns):
    return tuple(row[name] for name in columns)


def test_conflict_free_schedule(spark, any_tables):
    query = "SELECT * FROM claimed WHERE ends_at IS NOT NULL ORDER BY ends_at, starts_at, src_ord"
    last_kept, expected = {}, []
    for row in fetch_reference_rows(any_tables, query):
        previous = last_kept.get(part(row, PERSON_KEY))
        is_kept = previous is None or row["starts_at"] >= previous["ends_at"]
        if is_kept:
            last_kept[part(row, PERSON_KEY)] = row
        expected.append(
            {
                **row,
                "kept": is_kept,
                "blocked_by": None if is_kept else previous["src_ord"],
            }
        )
    assert_same_rows(conflict_free_schedule(spark, any_tables), expected)


def test_only_overlapping_intervals_are_scanned_in_python(spark, monkeypatch):
    scanned_ends = []

    def scan_spy(df, *args):
        scanned_ends.extend(end for (end,) in values(df, "span_end"))
        return scan_in_order(df, *args)

    monkeypatch.setattr(intervals, "scan_in_order", scan_spy)
    rows = [
        ("a", 1, 0, 10),
        ("a", 2, 10, 20),
        ("a", 3, 15, 30),
        ("a", 4, 30, 40),
        ("b", 5, 0, 50),
    ]
    intervals_df = spark.createDataFrame(
        rows, "who string, id long, span_start long, span_end long"
    )
    dropped_df = intervals.select_non_overlapping(intervals_df, ["who"], "id").filter(
        "NOT kept"
    )
    assert values(dropped_df, "id", "blocked_by") == [(3, 2)]
    assert sorted(scanned_ends) == [20, 30]


def test_waitlist_reallocation(spark, any_tables):
    open_slots = fetch_reference_rows(any_tables, OPEN_SLOTS_SQL)
    expected = []
    for row in fetch_reference_rows(any_tables, WAITLIST_SQL):
        candidates = [
            (
                abs(slot["start_min"] - row["start_min"]),
                slot["start_min"],
                slot["task_key"],
                index,
            )
            for index, slot in enumerate(open_slots)
            if part(slot, VENUE_DAY_KEY) == part(row, VENUE_DAY_KEY)
        ]
        _, start, task, index = min(
            (c for c in candidates if c[0] <= 120), default=[None] * 4
        )
        if index is not None:
            del open_slots[index]
        expected.append({**row, "new_start_min": start, "new_task_key": task})
    assert any(row["new_task_key"] for row in expected)
    assert_same_rows(queries.waitlist_reallocation(spark, any_tables), expected)


def test_reallocation_preserves_order_when_day_is_split_across_tasks(
    spark, tables_of, split_groups
):
    spots_by_start = {
        "9:00 AM": 0,
        "8:30 AM": 10,
        "9:30 AM": 10,
        "11:00 AM": 10,
        "11:15 AM": 10,
    }
    input_dir = tables_of(
        shifts=[
            shift(spots, start_time=start) for start, spots in spots_by_start.items()
        ],
        signups=[signup("Amy")] * 35,
    )
    reallocated_df = queries.waitlist_reallocation(spark, input_dir).orderBy("src_ord")
    actual = [start for (start,) in values(reallocated_df, "new_start_min")]
    assert actual == [510] * 10 + [570] * 10 + [660] * 10 + [None] * 5


def test_max_waitlist_placement_is_a_maximum_matching(spark, any_tables):
    waitlist = {
        row["src_ord"]: row for row in fetch_reference_rows(any_tables, WAITLIST_SQL)
    }
    slots = fetch_reference_rows(any_tables, OPEN_SLOTS_SQL)
    assignments = {}

    def is_within_one_day(row, start):
        return abs(start - row["starts_at"]) <= timedelta(days=1)

    def try_augment(row, visited):
        for index, slot in enumerate(slots):
            is_eligible = part(slot, VENUE_TASK_KEY) == part(
                row, VENUE_TASK_KEY
            ) and is_within_one_day(row, slot["starts_at"])
            if is_eligible and index not in visited:
                visited.add(index)
                if index not in assignments or try_augment(assignments[index], visited):
                    assignments[index] = row
                    return True
        return False

    max_placements = Counter(
        part(row, VENUE_TASK_KEY)
        for row in waitlist.values()
        if try_augment(row, set())
    )
    result = records(queries.max_waitlist_placement(spark, any_tables))
    placed_rows = [row for row in result if row["new_date"]]
    assert sorted(row["src_ord"] for row in result) == list(waitlist)
    assert all(
        row["placed_in_job"] == max_placements[part(row, VENUE_TASK_KEY)]
        for row in result
    )
    assert (
        max_placements
        and Counter(part(row, VENUE_TASK_KEY) for row in placed_rows) == max_placements
    )
    placements_by_shift = Counter(
        part(row, ("new_date", "new_start_min", *VENUE_TASK_KEY)) for row in placed_rows
    )
    assert placements_by_shift <= Counter(part(slot, SHIFT_KEY) for slot in slots)
    for row in placed_rows:
        start = datetime.combine(
            row["new_date"], time(*divmod(row["new_start_min"], 60))
        )
        assert is_within_one_day(waitlist[row["src_ord"]], start)


def test_balanced_roster_is_feasible_and_improves_coverage(spark, any_tables):
    roster = records(queries.balanced_roster(spark, any_tables))
    baseline = fetch_reference_rows(any_tables, "SELECT * FROM roster")
    claims = {
        row["src_ord"]: row
        for row in fetch_reference_rows(any_tables, "SELECT * FROM claimed")
    }
    slot_key = ("shift_ord", "slot_no")
    assert sorted(part(row, slot_key) for row in roster) == sorted(
        part(row, slot_key) for row in baseline
    )

    filled = [row for row in roster if row["placement"] != "open"]
    assert len({row["signup_ord"] for row in filled}) == len(filled)
    for row in filled:
        claim = claims[row["signup_ord"]]
        assert part(claim, PERSON_KEY + VENUE_DAY_KEY) == part(
            row, PERSON_KEY + VENUE_DAY_KEY
        )
        assert row["minutes_moved"] == row["start_min"] - claim["start_min"]
        assert abs(row["minutes_moved"]) <= 120
        assert (row["placement"] == "chosen") == (
            part(claim, SHIFT_KEY) == part(row, SHIFT_KEY)
        )

    default_duration = timedelta(minutes=1)
    slot_intervals = {
        part(slot, slot_key): (
            slot["ends_at"] or slot["starts_at"] + default_duration,
            slot["starts_at"],
        )
        for slot in baseline
    }

    def count_non_overlapping(rows):
        available_from, count = {}, 0
        for row in sorted(rows, key=lambda slot: slot_intervals[part(slot, slot_key)]):
            end, start = slot_intervals[part(row, slot_key)]
            if start >= available_from.get(part(row, PERSON_KEY), start):
                available_from[part(row, PERSON_KEY)], count = end, count + 1
        return count

    assert (
        count_non_overlapping(filled)
        == len(filled)
        > count_non_overlapping(row for row in baseline if row["filled"])
    )


def test_balanced_roster_iterates_until_no_request_can_be_reassigned(spark, tables_of):
    def make_hour_window(start):
        return {
            "start_time": format_time(60 * start),
            "end_time": format_time(60 * start + 60),
        }

    overnight = {"start_time": "11:00 PM", "end_time": "3:00 AM"}
    next_day = {"shift_date": "2025/06/02", **make_hour_window(1)}
    windows = [
        *map(make_hour_window, (6, 9, 12, 15)),
        make_hour_window(15),
        overnight,
        next_day,
    ]
    input_dir = tables_of(
        shifts=[shift(1, **window) for window in windows],
        signups=[
            signup("Amy" if n < 5 else "Bo", task=f"Unlisted {n} (Arena)", **window)
            for n, window in enumerate(windows)
        ],
    )
    moved_df = queries.balanced_roster(spark, input_dir).filter("placement = 'moved'")
    assert sorted(values(moved_df, "start_min")) == [
        (360,),
        (540,),
        (720,),
        (900,),
        (1380,),
    ]


def test_balanced_roster_distributes_workload_and_keeps_partners_together(
    spark, tables_of
):
    evening = {"start_time": "6:00 PM", "end_time": "8:00 PM"}
    input_dir = tables_of(
        shifts=[
            shift(1),
            shift(2, **evening),
            shift(1, start_time="7:00 PM", end_time="9:00 PM"),
        ],
        signups=[
            signup("Amy"),
            signup("Amy", **evening),
            signup("Yan", **evening),
            signup("Bo", **evening),
            signup("Zed", requester="YAN@example.com", **evening),
        ],
    )
    roster = values(
        queries.balanced_roster(spark, input_dir),
        "shift_ord",
        "first_name",
        "placement",
    )
    assert sorted(roster) == [
        (1, "Amy", "chosen"),
        (2, "Yan", "chosen"),
        (2, "Zed", "chosen"),
        (3, "Bo", "moved"),
    ]
