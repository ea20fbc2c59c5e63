"""Run jobs on small synthetic inputs and compare with results hand-computed from requirements."""

from dataclasses import dataclass

import pytest

from musterbook import plans
from tests import samples
from tests.compare import assert_same_rows, run_checks_concurrently
from tests.samples import change, format_time, shift, signup

GATE = "gate - cup (arena)"
DOOR = "door - cup (arena)"
AT_DOOR = {"task": "Door - Cup (Arena)"}
AT_HOTEL = {"task": "Desk - Cup (Hotel)"}
NEXT_DAY = {"shift_date": "2025/06/02"}


@dataclass
class Case:
    """Input ``tables`` and the ``expected`` values of SQL ``expressions`` over the job's result."""

    expressions: list[str]
    expected: list[tuple]
    tables: dict[str, list[dict]]


def case(expressions: str, *expected: tuple, **tables: list[dict]) -> Case:
    return Case(expressions.split(), list(expected), tables)


def at(start: float, end: float) -> dict:
    """Build the start and end time fields from hours after midnight."""
    return {
        "start_time": format_time(round(start * 60)),
        "end_time": format_time(round(end * 60)),
    }


def day_time_sql(timestamp_col: str) -> str:
    return f"date_format(convert_timezone('UTC',{timestamp_col}),'d/HH:mm')"


def in_year(year: int) -> dict:
    return {"shift_date": f"{year}/06/01"}


def sheet_row(spots: str, **changes) -> dict:
    return shift(None, **changes) | {"spots": spots}


CATALOG_CASES = {
    "expand_slots": case(
        "position shift_ord slot_no start_time duration_hours",
        (1, 2, 1, "09:00 AM", None),
        (2, 1, 1, "10:00 PM", 20.0),
        (3, 1, 2, "10:00 PM", 20.0),
        shifts=[
            shift(2, **at(22, 2)),
            shift(1, end_time="?"),
            shift(0),
            shift(3, location=None),
        ],
    ),
    "verify_catalog_against_export": case(
        "start_min claimed_rows placeholder_rows catalog_slots verdict",
        (60, 0, 1, 0, "not_in_catalog"),
        (120, 0, 0, 1, "not_on_site"),
        (180, 2, 0, 1, "more_on_site"),
        (240, 1, 0, 2, "more_in_catalog"),
        shifts=[
            shift(2),
            shift(1, **at(2, 9)),
            shift(1, **at(3, 9)),
            shift(2, **at(4, 9)),
        ],
        signups=[
            *(signup("Amy", spots_claimed=2, **at(hour, 10)) for hour in (9, 3, 3, 4)),
            *(signup("", who=None, **at(hour, 10)) for hour in (9, 1)),
        ],
    ),
    "catalog_drift": case(
        "start_min drift stored_slots sheet_slots signups seated_change",
        (60, "removed", 1, 0, 0, 0),
        (120, "resized", 3, 1, 2, -1),
        (180, "added", 0, 5, 1, 1),
        shifts=[shift(2), shift(1, **at(1, 9)), shift(3, **at(2, 9))],
        shift_sheet=[
            *(
                sheet_row(spots, **at(hour, 9))
                for hour, spots in enumerate(("six", "1", "5"), 1)
            ),
            sheet_row("1", location="ARENA"),
            sheet_row("1", end_time="noon"),
        ],
        signups=[signup("Amy", **at(hour, 9)) for hour in (2, 2, 3)],
    ),
}

EXPORT_CASES = {
    "earliest_signup_date": case(
        "signup_time signup_date",
        ("08:00:00", "2025/04/30"),
        ("9:00", "2025/05/09"),
        signups=[
            signup("Amy", signup_raw=ts)
            for ts in (
                "2025/05/01 08:00:00",
                "2025/04/30 08:00:00",
                "2025/05/09 9:00 PM",
            )
        ],
    ),
    "join_hours_and_shifts": case(
        "hours_worked num_shifts",
        (4.0, 2),
        (0.0, 0),
        signups=[
            signup("Amy"),
            signup("Amy"),
            signup("Amy", hours=None),
            signup("Bo", hours=None),
        ],
    ),
    "repeated_signups": case(
        "first_ord signups seated wasted_slots",
        (1, 2, 0, 0),
        (3, 3, 2, 1),
        shifts=[shift(2)],
        signups=[
            *[signup("Zed")] * 2,
            *[signup("Amy")] * 2,
            signup("Amy", start_time="09:00 AM"),
            signup("Amy", email="AMY@example.com"),
        ],
    ),
    "shared_email_audit": case(
        "address persons spellings signups top_names",
        ("a@example.com", 4, 2, 5, ["Di Poe", "Amy Poe", "Bo Poe"]),
        signups=[
            *(signup(name, email="a@example.com") for name in ("Di", "Di", "Cy", "Bo")),
            signup("Amy", email=" A@example.com"),
            *(
                signup(name, email=email)
                for name in ("Ed", "Flo")
                for email in (None, " ")
            ),
            *[signup("Gus")] * 2,
        ],
    ),
    "export_column_profile": case(
        "column_name='comment' null_rows blank_rows untrimmed_rows distinct_values top_rows",
        (True, 1, 1, 2, 2, 2),
        *[(False, 4, 0, 0, 0, 0)] * 7,
        *[(False, 0, 0, 0, 1, 4)] * 9,
        signups=[
            *(signup("Amy", comment=c) for c in (None, " ", "a ", "a ")),
            {"comment": "x"},
        ],
    ),
    "late_signup_audit": case(
        "src_ord late_seconds",
        (4, 86_401),
        signups=[
            signup("Amy", signup_raw=ts)
            for ts in (
                "2025/05/02 08:00:00",
                "2025/05/01 08:00:00",
                "?",
                "2025/05/01 07:59:59",
            )
        ],
    ),
    "signup_history": case(
        f"src_ord version_no change_id {day_time_sql('valid_from')} {day_time_sql('valid_to')} is_current who",
        (1, 1, None, None, "1/08:01", False, "Amy Poe"),
        (1, 2, 3, "1/08:01", "1/08:02", False, "Bo Poe"),
        (1, 3, 1, "1/08:03", None, True, "Cy Poe"),
        signups=[signup("Amy")],
        signup_changes=[
            change(1, "upsert", 3, **signup("Cy")),
            change(1, "cancel", 2),
            *[change(1, "upsert", 1, change_id=3, **signup("Bo"))] * 2,
            change(1, "hold", 9),
            change(7, "cancel", 1),
        ],
    ),
    "roster_displacements": case(
        "src_ord status_before status_after own_change email",
        (2, "seated", "unmatched", False, "cy@example.com"),
        (3, "unmatched", "absent", True, "di@example.com"),
        (9, "absent", "seated", True, "NONE"),
        shifts=[shift(2)],
        signups=[signup("Bo"), signup("Cy"), signup("Di")],
        signup_changes=[
            change(9, "upsert", 1, **signup("Amy", email=None)),
            change(3, "cancel", 1),
        ],
    ),
}

STAFFING_CASES = {
    "shift_fill_status": case(
        "task_key slots signups filled_slots open_slots waiting",
        (GATE, 3, 1, 1, 2, 0),
        (DOOR, 0, 2, 0, 0, 2),
        shifts=[shift(1), shift(2), shift(-5)],
        signups=[signup("Amy", spots_claimed=3), *[signup("Bo", **AT_DOOR)] * 2],
    ),
    "staffing_timeline": case(
        f"{day_time_sql('moment')} slots_on filled_on",
        ("1/23:30", 2, 1),
        ("1/23:45", 1, 0),
        ("2/00:00", 1, 0),
        shifts=[shift(2, **at(23.4, 23.75)), shift(1, **at(23.75, 0.25))],
        signups=[signup("Amy", **at(23.4, 5))],
    ),
    "unstaffed_gaps": case(
        f"{day_time_sql('gap_start')} {day_time_sql('gap_end')} gap_minutes",
        ("1/18:00", "1/19:00", 60),
        ("1/20:00", "2/03:00", 420),
        shifts=[
            shift(1, **at(18, 1)),
            shift(2, **at(19, 20)),
            shift(1, **NEXT_DAY, **at(1, 3)),
        ],
        signups=[signup("Amy", **at(19, 23))],
    ),
    "most_understaffed_shifts": case(
        "need_rank start_min slots open_slots share_of_open",
        (1, 240, 5, 4, 0.4),
        (2, 60, 2, 2, 0.2),
        (3, 120, 2, 2, 0.2),
        shifts=[
            shift(spots, **at(hour, 9)) for hour, spots in enumerate((2, 2, 2, 5, 1), 1)
        ],
        signups=[signup("Amy", **at(4, 9)), signup("Amy", **at(5, 9))],
    ),
    "coverage_cube": case(
        "role total_slots filled_slots volunteers slot_hours filled_hours",
        *[
            ("gate", 2, 1, 1, 8.0, 4.0),
            ("door", 1, 1, 1, 0.0, 0.0),
            ("ALL", 3, 2, 1, 8.0, 4.0),
        ]
        * 4,
        shifts=[shift(2, **at(22, 2)), shift(1, end_time=None, **AT_DOOR)],
        signups=[
            signup("Amy", **at(22, 23)),
            signup("Amy", **AT_DOOR),
            signup("Bo", **AT_DOOR),
        ],
    ),
    "fill_curve": case(
        "days_before filled_slots total_slots",
        *[(60, 0, 3), (30, 1, 3), (14, 1, 3), (7, 2, 3), (0, 3, 3)],
        shifts=[shift(3)],
        signups=[
            signup("Amy", signup_raw=f"2025/{day} 23:59:59")
            for day in ("05/02", "05/19", "06/01", "06/01", "never")
        ],
    ),
    "attendance_report": case(
        "seated no_shows no_show_rate late_arrivals mean_delay_minutes",
        (4, 1, 0.25, 1, 10.25),
        shifts=[shift(4)],
        signups=[
            signup("Amy", checkin_raw=checkin)
            for checkin in (
                None,
                "yes",
                "2025/06/01 09:10:00",
                "2025/06/01 09:10:30",
                None,
            )
        ],
    ),
    "meal_counts": case(
        "day(meal_date) meal portions",
        (1, "lunch", 1),
        (2, "breakfast", 1),
        shifts=[shift(2, **at(8, 18)), shift(1, **at(22, 7))],
        signups=[
            *(signup(name, **at(8, 18)) for name in ("Amy", "Amy", "Bo")),
            signup("Cy", **at(22, 7)),
        ],
    ),
    "first_come_assignment": case(
        "src_ord queue_place seated seated_by_default",
        (1, 3, False, True),
        (2, 2, False, False),
        (3, 1, True, False),
        shifts=[shift(1)],
        signups=[
            signup("Amy", signup_raw=None),
            signup("Bo"),
            signup("Cy", signup_raw="2025/04/01 08:00:00"),
        ],
    ),
    "party_size_assignment": case(
        "src_ord asked granted first_place",
        (1, 2, 0, None),
        (2, 5, 3, 2),
        (3, 1, 1, 1),
        shifts=[shift(4)],
        signups=[
            signup(name, spots_claimed=n)
            for name, n in (("Cy", 2), ("Bo", 5), ("Amy", 0))
        ],
    ),
    "nearest_open_shift": case(
        "src_ord offer_start_min offer_task_key minutes_moved",
        (2, 480, DOOR, -60),
        (3, 480, DOOR, -60),
        (4, None, None, None),
        shifts=[
            *(shift(1, **at(hour, 11)) for hour in (8, 9, 10)),
            shift(1, **at(8, 9), **AT_DOOR),
        ],
        signups=[signup("Amy"), signup("Bo"), signup("Cy"), signup("Di", **NEXT_DAY)],
    ),
    "stay_on_candidates": case(
        "start_min candidate_rank src_ord wait_minutes",
        (720, 1, 2, 0),
        (720, 2, 1, 60),
        shifts=[
            shift(4),
            shift(1, **at(12, 13)),
            shift(1, location="Hotel", **AT_HOTEL),
        ],
        signups=[
            signup("Amy"),
            signup("Bo", **at(9, 12)),
            signup("Cy", end_time="10:59 AM"),
            signup("Di"),
            signup("Di", **at(9, 11.5), **AT_HOTEL),
            signup("Zed"),
        ],
    ),
}

VOLUNTEER_CASES = {
    "headcount_by_identity": case(
        "day signups persons emails display_names",
        ("2025/06/01", 3, 3, 2, 2),
        ("All Days", 5, 4, 3, 3),
        signups=[
            signup("Amy"),
            *(signup(name, email=None) for name in ("Amy", "Bo")),
            *(signup(name, shift_date="TBD") for name in ("Amy", "Cy")),
        ],
    ),
    "hours_reconciliation": case(
        "reported_hours unseated_hours roster_hours mismatches",
        (6.02, 2.02, 20.0, 1),
        shifts=[shift(1, **at(22, 2))],
        signups=[
            signup("Amy", hours=4.0, **at(22, 2)),
            *(signup("Amy", hours=hours) for hours in (2.02, None)),
        ],
    ),
    "top_volunteers_per_venue": case(
        "hours_worked place",
        *[(4.0, 1)] * 9,
        *[(3.0, 10)] * 2,
        signups=[
            *[signup(f"P{n}") for n in range(9)] * 2,
            *(signup(f"Q{n}", hours=hours) for n, hours in enumerate((3.0, 3.0, 1.0))),
            signup("Zed", hours=0.0, **AT_HOTEL),
        ],
    ),
    "shirt_order_by_venue": case(
        "location size_s size_xl size_other size_unknown shirts",
        ("Hotel", 0, 1, 0, 0, 1),
        ("Arena", 0, 0, 1, 1, 2),
        signups=[
            signup("Amy", shirt_size="S"),
            signup("Amy", shirt_size=" xL"),
            signup("Amy", **at(8, 9), **AT_HOTEL),
            signup("Bo", shirt_size=""),
            signup("Cy"),
        ],
    ),
    "season_retention": case(
        "cohort season active cohort_size retention back_after_break",
        (2024, 2024, 2, 2, 1.0, 0),
        (2024, 2025, 1, 2, 0.5, 0),
        (2024, 2026, 2, 2, 1.0, 1),
        signups=[
            *(signup("Amy", **in_year(year)) for year in (2024, 2024, 2025, 2026)),
            signup("Bo", **in_year(2024)),
            signup("Robert", email="BO@example.com", **in_year(2026)),
        ],
    ),
    "lead_time_percentiles": case(
        "role signups mean_days p10_days p50_days p90_days",
        ("gate", 4, 10.0, -2, 1, 31),
        signups=[
            *(
                signup("Amy", signup_raw=f"2025/0{day} 23:00:00")
                for day in ("6/03", "5/31", "5/22")
            ),
            signup("Bo", task="GATE"),
        ],
    ),
    "service_records": case(
        "shifts confirmed_hours",
        (2, 3.0),
        shifts=[shift(1), shift(1, **at(10, 12)), shift(1, **at(14, 15))],
        signups=[
            *(
                signup("Amy", checkin_raw="yes", **at(hour, hour + 2))
                for hour in (9, 10, 17)
            ),
            signup("Amy", **at(14, 15)),
        ],
    ),
    "itinerary_pages": case(
        "page seated_shifts itinerary.src_ord",
        (1, 3, [51, *range(1, 50)]),
        (2, 0, [50]),
        shifts=[shift(3)],
        signups=[*[signup("Amy")] * 50, signup("Amy", **at(8, 9))],
    ),
    "comment_pages": case(
        "page comments",
        (1, "\n".join(map(str, range(20)))),
        (2, "20"),
        signups=[signup("Amy"), *(signup("Amy", comment=str(n)) for n in range(21))],
    ),
    "double_bookings": case(
        "src_ord clashes",
        *[(2, 2), (3, 2), (4, 2)],
        signups=[
            signup("Amy", **at(20, 22)),
            *[signup("Amy", **at(22, 2))] * 2,
            signup("Amy", **at(1, 3), **NEXT_DAY, **AT_HOTEL),
            signup("Bo", **at(22, 2)),
        ],
    ),
    "duty_stretches": case(
        f"first_ord {day_time_sql('starts_at')} {day_time_sql('ends_at')} signups duty_minutes",
        (1, "1/09:00", "1/13:00", 3, 225),
        (4, "1/13:18", "1/14:00", 1, 42),
        signups=[
            signup("Amy", **at(*span))
            for span in ((10, 11), (9, 12), (12.25, 13), (13.3, 14))
        ],
    ),
    "frequent_crewmates": case(
        "person_a person_b shared_shifts similarity",
        (1, 2, 3, 0.75),
        signups=[
            signup("Bo", task=None),
            *(signup("Amy", **at(hour, 9)) for hour in (1, 2, 3, 4)),
            *(signup("Bo", **at(hour, 9)) for hour in (1, 2, 3)),
            *(signup("Cy", **at(hour, 9)) for hour in (1, 2, 2)),
        ],
    ),
}

CASES = CATALOG_CASES | EXPORT_CASES | STAFFING_CASES | VOLUNTEER_CASES


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    queries = plans.all_queries()
    root_dir = tmp_path_factory.mktemp("by-hand")

    def check_case(name):
        (case_dir := root_dir / name).mkdir()
        test_case = CASES[name]
        result_df = queries[name](
            spark, samples.write_tables(case_dir, **test_case.tables)
        )
        actual_df = result_df.selectExpr(
            *(f"{expr} AS c{i}" for i, expr in enumerate(test_case.expressions))
        )
        assert_same_rows(
            actual_df, [dict(zip(actual_df.columns, row)) for row in test_case.expected]
        )

    return run_checks_concurrently(request, check_case)


@pytest.mark.parametrize("name", CASES)
def test_matches_hand_computed_result(outcomes, name):
    outcomes[name].result()
