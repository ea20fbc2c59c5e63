"""Reconciliation and data quality checks for the signup export and the shift catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    length,
    lit,
)

from musterbook.functions.text import trim
from musterbook.functions.times import SECONDS_PER_DAY
from musterbook.operators import cleaning, seating
from musterbook.operators.ordering import (
    max_before,
    add_running_aggregates,
    top_per_group,
)
from musterbook.operators.rows import union_by_name, sum_by
from musterbook.operators.venues import VenueRules
from musterbook.schemas import PERSON_KEY, SHIFT_KEY


def find_catalog_mismatches(
    export: DataFrame, catalog: DataFrame, rules: VenueRules
) -> DataFrame:
    """Return shifts whose slot count on the signup site differs from the catalog's.

    Each row of the raw export, claimed or placeholder, represents one slot on the site.
    """
    export_slots = cleaning.build_match_key(cleaning.parse_shift_times(export), rules)
    site_counts = cleaning.filter_valid_shift_keys(export_slots).selectExpr(
        *SHIFT_KEY,
        "CAST(who IS NOT NULL AS int) AS claimed_rows",
        "CAST(who IS NULL AS int) AS placeholder_rows",
    )
    verdict_sql = """CASE
        WHEN catalog_slots = 0 THEN 'not_in_catalog'
        WHEN claimed_rows + placeholder_rows = 0 THEN 'not_on_site'
        WHEN claimed_rows + placeholder_rows > catalog_slots THEN 'more_on_site'
        ELSE 'more_in_catalog' END"""
    return (
        sum_by(
            SHIFT_KEY, site_counts, seating.select_capacity(catalog, "catalog_slots")
        )
        .filter("claimed_rows + placeholder_rows != catalog_slots")
        .withColumn("verdict", expr(verdict_sql))
    )


def catalog_drift(
    signups: DataFrame, stored_catalog: DataFrame, sheet_catalog: DataFrame
) -> DataFrame:
    """Return shift capacity changes between two prepared catalogs and their effect on seating."""
    totals = sum_by(
        SHIFT_KEY,
        seating.select_capacity(stored_catalog, "stored_slots"),
        seating.select_capacity(sheet_catalog, "sheet_slots"),
        seating.demand(signups),
    )
    return totals.filter("stored_slots != sheet_slots").selectExpr(
        *SHIFT_KEY,
        """CASE WHEN stored_slots = 0 THEN 'added' WHEN sheet_slots = 0 THEN 'removed'
            ELSE 'resized' END AS drift""",
        "stored_slots",
        "sheet_slots",
        "signups",
        "least(signups, sheet_slots) - least(signups, stored_slots) AS seated_change",
    )


def repeated_signups(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find duplicate signups per person and shift, and count the slots they waste."""
    return (
        seating.queue_signups(cleaning.filter_valid_shift_keys(signups), catalog)
        .groupBy(*PERSON_KEY, *SHIFT_KEY)
        .agg(
            F.min("src_ord").alias("first_ord"),
            count("*").alias("signups"),
            count_if("seated").alias("seated"),
        )
        .filter("signups > 1")
        .selectExpr(
            "first_ord",
            "who",
            "email",
            *SHIFT_KEY,
            "signups",
            "seated",
            "greatest(seated - 1, 0) AS wasted_slots",
        )
    )


def shared_email_audit(
    signups_with_address: DataFrame, max_names: int = 3
) -> DataFrame:
    """Return email addresses shared by multiple people, with their most frequent display names."""
    person_counts = (
        signups_with_address.filter("address IS NOT NULL")
        .groupBy("address", *PERSON_KEY)
        .agg(count("*").alias("signups"))
    )
    shared_addresses = (
        person_counts.groupBy("address")
        .agg(
            count("*").alias("persons"),
            count_distinct("email").alias("spellings"),
            F.sum("signups").alias("signups"),
        )
        .filter("persons > 1")
    )
    name_counts = sum_by(
        ["address", "who"], person_counts.select("address", "who", "signups")
    )
    top_names = (
        top_per_group(
            name_counts, ["address"], [desc("signups"), "who"], max_names, "place"
        )
        .groupBy("address")
        .agg(expr("sort_array(collect_list(struct(place, who))).who AS top_names"))
    )
    return shared_addresses.join(top_names, "address")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string columns: null, blank, untrimmed and distinct counts, max length and mode."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value_counts = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_names = df.sparkSession.range(1).select(
        explode(lit(string_columns)).alias("column_name")
    )

    def build_count_sql(condition: str) -> str:
        return f"coalesce(sum(count) FILTER (WHERE {condition}), 0)"

    return (
        union_by_name(value_counts, column_names)
        .withColumn("trimmed", trim("value"))
        .groupBy("column_name")
        .agg(
            expr(build_count_sql("value IS NULL")).alias("null_rows"),
            expr(build_count_sql("trimmed = ''")).alias("blank_rows"),
            expr(build_count_sql("trimmed NOT IN ('', value)")).alias("untrimmed_rows"),
            count("value").alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
            expr("min(IF(value IS NULL, NULL, struct(-count AS rarity, value)))").alias(
                "top"
            ),
        )
        .selectExpr(
            "*", "top.value AS top_value", "coalesce(-top.rarity, 0) AS top_rows"
        )
        .drop("top")
    )


def find_late_signups(
    claimed_signups: DataFrame, grace_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return signups over ``grace_seconds`` older than the newest preceding one in export order."""
    signup_times = claimed_signups.selectExpr(
        "src_ord", "unix_seconds(signed_at) AS signed"
    ).dropna()
    return (
        add_running_aggregates(
            signup_times, [], ["src_ord"], {"newest": max_before("signed")}
        )
        .filter(f"newest - signed > {grace_seconds}")
        .selectExpr(
            "src_ord",
            "timestamp_seconds(signed) AS signed_at",
            "timestamp_seconds(newest) AS newest_before",
            "newest - signed AS late_seconds",
        )
    )
