"""What-if analyses of alternative slot allocation policies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.operators import seating
from musterbook.operators.cleaning import filter_valid_shift_keys
from musterbook.operators.ordering import add_row_numbers
from musterbook.schemas import SHIFT_KEY


def first_come_assignment(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Assign slots by signup time, nulls last, and include the default alphabetical result."""
    valid_signups = filter_valid_shift_keys(signups)
    return add_row_numbers(
        seating.queue_signups(valid_signups, catalog),
        ["signed_at", "src_ord"],
        SHIFT_KEY,
        "queue_place",
        row_id=["src_ord"],
        stand_in=valid_signups,
    ).selectExpr(
        "src_ord",
        "queue_place",
        "queue_place <= slots AS seated",
        "seated AS seated_by_default",
    )


def party_size_assignment(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Allocate each signup its requested slots, in seat order, until capacity is exhausted."""
    requests = filter_valid_shift_keys(signups).withColumn(
        "asked", expr("greatest(spots_claimed, 1)")
    )
    return seating.add_cumulative_demand(requests, catalog, taken="asked").selectExpr(
        "src_ord",
        "asked",
        "CAST(greatest(0, least(asked, slots - taken)) AS int) AS granted",
        "IF(taken < slots, taken + 1, NULL) AS first_place",
    )
