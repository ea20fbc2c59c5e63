"""Test that sort parallelism scales with table size, regardless of session shuffle partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from musterbook.operators.ordering import add_row_numbers
from musterbook.operators.skew import BUCKET_ROWS_SETTING, TASK_ROWS_SETTING
from tests.compare import setting


@pytest.mark.parametrize(
    ("group", "position"), [([], "id + 1"), (["ten"], "id % 10 + 1")]
)
def test_sort_partition_size_is_bounded(spark, group, position):
    df = spark.range(40_000).selectExpr("id", "id div 10 AS ten")
    with setting(spark, BUCKET_ROWS_SETTING, "64"), setting(
        spark, TASK_ROWS_SETTING, "500"
    ):
        numbered_df = add_row_numbers(df, ["id"], group)
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), expr(f"count_if(position = {position}) AS in_place")
    )
    max_rows, correct_count = partition_stats_df.agg(
        F.max("rows"), F.sum("in_place")
    ).first()
    assert max_rows < 1000
    assert correct_count == 40_000
