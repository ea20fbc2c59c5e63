"""Test that signup details are shuffled only twice when building the roster."""

from musterbook.plans.reports import queries
from tests.compare import get_physical_plan, values
from tests.samples import shift, signup


def test_roster_avoids_joins_and_does_not_shuffle_person_ids(spark, tables_of):
    input_dir = tables_of(
        shifts=[shift(2, location="arena"), shift(1), shift(1, location="arena")],
        signups=[signup("Bo", comment="second"), signup("Amy", comment="first")],
    )
    roster_df = queries.checkin_roster(spark, input_dir)
    plan = get_physical_plan(roster_df)
    assert "Join" not in plan
    assert not any(
        "person_id" in node for node in plan.split("\n\n") if ") Exchange" in node
    )
    assert values(roster_df, "position", "shift_ord", "slot_no", "comment") == [
        (1, 2, 1, "first"),
        (2, 1, 1, "second"),
        (3, 1, 2, None),
        (4, 3, 1, None),
    ]
