"""Test seating and report invariants, venue rules, and the main queries' physical plans."""

from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from musterbook.analytics import schedules
from musterbook.operators import reports, seating
from musterbook.operators.venues import MAX_INLINE_RULES, VenueRules
from musterbook.plans.reports import queries
from musterbook.sources.tables import Tables
from tests.compare import get_physical_plan, values
from tests.samples import format_time, shift, signup

START_TIMES = st.sampled_from([540, 600, 780])


@settings(max_examples=4)
@example(shift_specs=[(540, 1)], signup_specs=[(540, "Amy"), (540, "Amy")])
@given(
    shift_specs=st.lists(st.tuples(START_TIMES, st.integers(-1, 4)), max_size=6),
    signup_specs=st.lists(
        st.tuples(START_TIMES, st.sampled_from(["Amy", "Bo", "Zed"])), max_size=15
    ),
)
def test_assigns_slots_in_name_order_up_to_capacity(
    spark, tables_of, shift_specs, signup_specs
):
    tables = Tables(
        spark,
        tables_of(
            shifts=[
                shift(spots, start_time=format_time(start))
                for start, spots in shift_specs
            ],
            signups=[
                signup(name, start_time=format_time(start))
                for start, name in signup_specs
            ],
        ),
    )
    roster_df = seating.assign_slots(tables.signups.repartition(3), tables.catalog)
    slots = values(roster_df, "start_min", "signup_ord")

    capacity = Counter(start for start, spots in shift_specs for _ in range(spots))
    ranked = sorted((name, n, start) for n, (start, name) in enumerate(signup_specs, 1))
    expected_ords = [
        [n for _, n, start_min in ranked if start_min == start][: capacity[start]]
        for start in capacity
    ]
    assert Counter(start for start, _ in slots) == capacity
    assert sorted(signup_ord for _, signup_ord in slots if signup_ord) == sorted(
        sum(expected_ords, [])
    )


def test_assign_slots_accepts_custom_order(spark, tables_of):
    tables = Tables(
        spark, tables_of(shifts=[shift(1)], signups=[signup("Zed"), signup("Amy")])
    )
    roster_df = seating.assign_slots(tables.signups, tables.catalog, order=["src_ord"])
    assert values(roster_df, "first_name") == [("Zed",)]


def test_assigns_seats_without_exploding_large_shift(spark, tables_of):
    catalog = [shift(31), shift(1), shift(50_000_000)]
    data_dir = tables_of(shifts=catalog, signups=[signup("Amy")] * 70)
    seats = values(
        queries.assign_seats(spark, data_dir).orderBy("seat"), "shift_ord", "slot_no"
    )
    assert seats == [(1, n) for n in range(1, 32)] + [(2, 1)] + [
        (3, n) for n in range(1, 39)
    ]


def test_delimiters_in_names_do_not_cause_person_id_collisions(spark, tables_of):
    names = [("a:b", "c"), ("a", "b:c"), ('a","b', "c"), ("a", 'b","c')]
    data_dir = tables_of(
        signups=[
            signup("Amy", first_name=first, last_name=last) for first, last in names
        ]
    )
    assert len(
        set(values(queries.people_directory(spark, data_dir), "person_id"))
    ) == len(names)


def test_hot_person_key_aggregates_to_one_complete_row(spark, tables_of, split_groups):
    comments = [f"note {n}" + "!" * (400_000 if n == 7 else 0) for n in range(12_000)]
    data_dir = tables_of(
        signups=[*(signup("Amy", comment=text) for text in comments), signup("Bo")]
    )
    report_df = queries.workload_report(spark, data_dir)
    assert values(report_df, "position", "first_ord", "hours_worked", "comments") == [
        (1, 1, 24_000.0, "\n".join(comments)),
        (2, 12_001, 2.0, ""),
    ]
    tables = Tables(spark, data_dir)
    itineraries_df = schedules.build_volunteer_itineraries(
        tables.signups, tables.catalog
    )
    actual = sorted(values(itineraries_df, "first_name", "itinerary.src_ord"))
    assert actual == [("Amy", list(range(1, 12_001))), ("Bo", [12_001])]


def test_visible_only_excludes_private_columns(spark, small_tables):
    roster_df = queries.checkin_roster(spark, small_tables, visible_only=True)
    log_df = queries.signup_log(spark, small_tables, visible_only=True)
    assert roster_df.columns == ["position", *reports.ROSTER_VISIBLE_COLUMNS]
    assert log_df.columns == ["position", *reports.LOG_VISIBLE_COLUMNS]
    assert not {"email", "phone", "comment"} & set(roster_df.columns)


@pytest.mark.parametrize("inline_limit", [MAX_INLINE_RULES, 1])
def test_rules_apply_in_order_and_match_keywords_literally(
    spark, tables_of, split_groups, inline_limit
):
    keywords = ["Arena", "Hotel", "St. +", "it's \\${x}", "𠮷"]
    venue_by_task = {
        "Hotel shuttle to Arena": "Arena",
        "Gate (arena)": None,
        "StX  ": None,
        "(St. +)": "St. +",
        "it's \\${x}!": "it's \\${x}",
        "a𠮷": "𠮷",
        "": None,
        None: None,
    }
    data_dir = tables_of(
        venue_rules=[{"keyword": keyword, "location": keyword} for keyword in keywords],
        signups=[signup("Amy", task=task) for task in venue_by_task for _ in range(9)],
    )
    rules = VenueRules(
        spark.read.parquet(f"{data_dir}/venue_rules.parquet"), inline_limit
    )
    actual = values(rules.classify(Tables(spark, data_dir).claimed), "task", "location")
    assert Counter(actual) == dict.fromkeys(venue_by_task.items(), 9)


@pytest.mark.parametrize("inline_limit", [MAX_INLINE_RULES, 1])
def test_empty_keyword_matches_every_non_null_task(spark, tables_of, inline_limit):
    data_dir = tables_of(
        venue_rules=[
            {"keyword": "Arena", "location": "Arena"},
            {"keyword": "", "location": "Rest"},
        ],
        signups=[
            signup("Amy", task=task) for task in ("Arena Arena", "", "Lake", None)
        ],
    )
    rules = VenueRules(
        spark.read.parquet(f"{data_dir}/venue_rules.parquet"), inline_limit
    )
    matched_df = rules.match(Tables(spark, data_dir).export).orderBy("src_ord")
    actual = values(matched_df, "location", "rules_matched")
    assert actual == [("Arena", 2), ("Rest", 1), ("Rest", 1), (None, 0)]


@pytest.mark.parametrize(
    "query", [queries.assign_seats, queries.checkin_roster, queries.signup_log]
)
def test_plans_stay_distributed_and_in_the_jvm(spark, small_tables, query):
    plan = get_physical_plan(query(spark, small_tables))
    for forbidden in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan
