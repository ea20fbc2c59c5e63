"""Aggregates per volunteer and per email over all claimed signups, with or without a slot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, count_distinct, explode, expr

from musterbook.operators.cleaning import derive_person_id
from musterbook.operators.ordering import PAGE_ROWS, paginate, top_per_group
from musterbook.schemas import PERSON_KEY

# Signup date and time are compared as the raw strings exported by the site.
SIGNUP_ORDER = ("signup_date", "signup_time", "src_ord")

_MEASURES = {
    "signups": "count(*)",
    "first_ord": "min(src_ord)",
    "hours_worked": "coalesce(sum(hours), 0D)",
    "num_shifts": "count(hours)",
    "comments": """array_join(sort_array(
        collect_list(IF(comment IS NULL, NULL, struct(src_ord, comment)))).comment, chr(10))""",
    "shirt_sizes": "collect_set(shirt_size)",
    "first_signup": """min(struct(
        isnull(signup_date), signup_date, isnull(signup_time), signup_time, src_ord))""",
}


def aggregate_per_person(signups: DataFrame, *measures: str) -> DataFrame:
    """Return one row per person with ``person_id`` and the requested measures, in one shuffle.

    ``signups`` is the signup count and ``first_ord`` is the minimum ``src_ord``.
    ``hours_worked`` sums the reported hours and ``num_shifts`` counts signups with non-null hours.
    ``comments`` concatenates comments with newlines, in export order. The result must fit within
    Spark's 2 GB row limit; :func:`comment_pages` has no such limit.
    ``shirt_sizes`` holds the distinct sizes, and ``first_signup`` is a struct with the
    ``SIGNUP_ORDER`` columns of the earliest signup.
    """
    if measures:
        people = signups.groupBy(*PERSON_KEY).agg(*map(_measure_column, measures))
    else:
        people = signups.select(*PERSON_KEY).distinct()
    return derive_person_id(people).select("person_id", *PERSON_KEY, *measures)


def comment_pages(signups: DataFrame, page_rows: int = PAGE_ROWS) -> DataFrame:
    """Return each person's newline-separated comments in export order, ``page_rows`` per page."""
    commented_signups = signups.filter("comment IS NOT NULL")
    return paginate(
        commented_signups, PERSON_KEY, ["src_ord"], "comment", page_rows
    ).selectExpr(*PERSON_KEY, "page", "array_join(items, chr(10)) AS comments")


def join_hours_and_shifts(hour_totals: DataFrame, shift_totals: DataFrame) -> DataFrame:
    """Full outer join separately stored hour and shift totals on ``person_id``."""
    return hour_totals.select("person_id", "hours_worked").join(
        shift_totals.select("person_id", "num_shifts"), "person_id", "full"
    )


def workload_averages(signups: DataFrame) -> DataFrame:
    """Average hours and shifts per person, including people with none; null for empty input."""
    return mean_workload(aggregate_per_person(signups, "hours_worked", "num_shifts"))


def mean_workload(person_totals: DataFrame) -> DataFrame:
    """Compute :func:`workload_averages` from the output of :func:`aggregate_per_person`."""
    return person_totals.selectExpr(
        "count(*) AS people",
        "avg(hours_worked) AS avg_hours",
        "avg(num_shifts) AS avg_shifts",
    )


def shirt_counts(signups: DataFrame) -> DataFrame:
    """Count distinct people per raw shirt size. A person with two sizes counts toward both."""
    return (
        signups.filter("shirt_size IS NOT NULL")
        .groupBy("shirt_size")
        .agg(count_distinct(*PERSON_KEY).alias("shirts"))
    )


def count_shirts(person_totals: DataFrame) -> DataFrame:
    """Compute :func:`shirt_counts` from the output of :func:`aggregate_per_person`."""
    sizes = person_totals.select(explode("shirt_sizes").alias("shirt_size"))
    return sizes.groupBy("shirt_size").agg(count("*").alias("shirts"))


def earliest_signup_date(signups: DataFrame) -> DataFrame:
    """Return the earliest signup date per person and signup time of day."""
    earliest_dates = signups.groupBy(*PERSON_KEY, "signup_time").agg(
        F.min("signup_date").alias("signup_date")
    )
    return derive_person_id(earliest_dates).select(
        "person_id", "first_name", "last_name", "signup_time", "email", "signup_date"
    )


def first_signup_per_email(signups: DataFrame) -> DataFrame:
    """Deduplicate by exact email, keeping the earliest signup even if several people share it."""
    order_cols = [asc_nulls_last(name) for name in SIGNUP_ORDER]
    return top_per_group(signups, ["email"], order_cols, 1, "place").select(
        "email", "src_ord", "first_name", "last_name", "signup_date", "signup_time"
    )


def _measure_column(name: str) -> Column:
    return expr(f"{_MEASURES[name]} AS {name}")
