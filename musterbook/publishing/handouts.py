"""Supplementary exports: the CSV catalog, venue sheets and itineraries.

Each function overwrites its previous output, then reads back and returns the written data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.schemas import CATALOG_HEADERS
from musterbook.sources.datasets import store


def snapshot_catalog(catalog: DataFrame, path: str, order_by: str) -> DataFrame:
    """Write a catalog to CSV with the input headers, sorted by ``order_by``, without validation."""
    csv_df = catalog.orderBy(order_by).selectExpr(
        *(
            f"nullif(CAST({column} AS string), '') AS `{header}`"
            for column, header in CATALOG_HEADERS.items()
        )
    )
    return store(csv_df, path, "csv").toDF(*CATALOG_HEADERS)


def write_venue_sheets(sheets: DataFrame, path: str) -> DataFrame:
    """Write CSV sheets partitioned by location. Large sheets span multiple files in line order.

    The partition value is a slug of the location plus a hash of its exact text, because
    locations may contain characters that are invalid in directory names.
    """
    slug_expr = (
        "btrim(left(regexp_replace(lower(location), '[^a-z0-9]+', '-'), 60), '-')"
    )
    keyed_df = sheets.withColumn(
        "sheet", expr(f"{slug_expr} || '-' || left(sha2(location, 256), 16)")
    )
    return store(keyed_df.orderBy("sheet", "line_no"), path, "csv", ["sheet"]).drop(
        "sheet"
    )


def write_itineraries(itineraries: DataFrame, path: str) -> DataFrame:
    """Write itineraries as JSON Lines for the mailer, partitioned by season."""
    return store(itineraries, path, "json", ["season"])
