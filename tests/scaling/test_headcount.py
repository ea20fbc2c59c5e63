"""Test that headcounts run separately per identity definition and scale partitions with input."""

from musterbook.operators.skew import TASK_ROWS_SETTING
from musterbook.plans.volunteers import queries
from tests.compare import get_physical_plan, setting, values
from tests.samples import signup


def test_rows_are_not_expanded_per_identity_definition(spark, tables_of):
    rows = [
        signup(f"P{n}", who=f"W{n % 7}", email=f"{n % 5}@example.com")
        for n in range(50)
    ]
    with setting(spark, TASK_ROWS_SETTING, "10"):
        headcount_df = queries.headcount_by_identity(spark, tables_of(signups=rows * 2))
    plan = get_physical_plan(headcount_df)
    assert "Expand" not in plan
    assert plan.count(", 10), REPARTITION_BY_NUM") == 3
    assert sorted(values(headcount_df)) == [
        ("2025/06/01", 100, 50, 5, 7),
        ("All Days", 100, 50, 5, 7),
    ]
