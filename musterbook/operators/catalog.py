"""Shift catalog preparation, and expansion into one row per unit of capacity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.operators.cleaning import (
    build_match_key,
    filter_valid_shift_keys,
    parse_shift_times,
)
from musterbook.operators.rows import repeat_rows
from musterbook.schemas import CATALOG_HEADERS


def prepare_catalog(shifts_df: DataFrame) -> DataFrame:
    """Parse the catalog's dates and times, and add the shift key."""
    return build_match_key(parse_shift_times(shifts_df))


def filter_shifts_with_capacity(catalog_df: DataFrame) -> DataFrame:
    """Return the catalog rows with a valid shift key and positive capacity."""
    return filter_valid_shift_keys(catalog_df).filter("spots > 0")


def explode_slots(shifts_df: DataFrame) -> DataFrame:
    """Repeat each row ``spots`` times. Slots are keyed by ``shift_ord`` and ``slot_no``."""
    return (
        repeat_rows(shifts_df, "spots", "slot_no", row_id=["src_ord"])
        .withColumn("slot_no", expr("CAST(slot_no AS int)"))
        .withColumnRenamed("src_ord", "shift_ord")
    )


def sheet_to_catalog(sheet_df: DataFrame) -> DataFrame:
    """Convert the coordinators' all-string sheet to a catalog: empty cells to null, spots to int."""
    catalog_df = sheet_df.selectExpr(
        "sheet_row AS src_ord",
        *(f"nullif({name}, '') AS {name}" for name in CATALOG_HEADERS),
    )
    return catalog_df.withColumn(
        "spots", expr(r"try_cast(regexp_extract(spots, r'\A[0-9]{1,9}\z', 0) AS int)")
    )
