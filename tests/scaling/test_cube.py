"""Test that the coverage cube scales distinct-count partitions with the number of people."""

from musterbook.operators.skew import TASK_ROWS_SETTING
from musterbook.plans.staffing import queries
from tests.compare import get_physical_plan, setting, values
from tests.samples import shift, signup


def test_subtotal_partitions_scale_with_person_count(spark, tables_of):
    input_dir = tables_of(
        shifts=[shift(60)], signups=[signup(f"P{n}") for n in range(50)]
    )
    with setting(spark, TASK_ROWS_SETTING, "20"):
        cube_df = queries.coverage_cube(spark, input_dir)
    # (50 people + 1 catalog row) x 8 grouping sets at 20 rows per task needs 21 partitions.
    assert ", 21), REPARTITION_BY_NUM" in get_physical_plan(cube_df)
    assert (
        values(cube_df, "total_slots", "filled_slots", "volunteers")
        == [(60, 50, 50)] * 8
    )
