"""Helpers for running jobs and comparing their results with equivalent DuckDB queries."""

import io
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from musterbook.plans import with_shared_ctes

# Tests run thousands of tiny stages, which finish too quickly to benefit from the optimizing JIT
# compiler or a large memory page size.
SHORT_STAGE_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
    "-XX:ReservedCodeCacheSize=600m",
    "spark.buffer.pageSize": "4m",
    "spark.sql.ui.explainMode": "simple",
}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. On exit it reverts to its default, not its previous value."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of each selected test using the requesting fixture.

    Small jobs are dominated by single-threaded query planning, so several run concurrently.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in names}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def fetch_reference_rows(data_dir: str, query: str) -> list[dict]:
    """Run a query with the shared CTEs and return its rows as input for a brute-force check."""
    return run_sql(data_dir, with_shared_ctes(query)).to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps converted to naive UTC."""
    rows = df.toArrow().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving Spark's row order."""
    return [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(df: DataFrame, expected: pa.Table | list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    if isinstance(expected, pa.Table):
        assert df.columns == expected.column_names
        expected = expected.to_pylist()
    actual_rows = sorted((tuple(row.values()) for row in records(df)), key=_sort_key)
    expected_rows = sorted(
        (tuple(_normalize_value(row[name]) for name in df.columns) for row in expected),
        key=_sort_key,
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, got, want)), f"found {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
