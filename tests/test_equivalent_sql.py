"""Test that every job with an equivalent SQL query returns the same rows as that query."""

import pytest

from musterbook import plans
from musterbook.operators.skew import BUCKET_ROWS_SETTING
from musterbook.plans.reports import queries as reports
from tests.compare import assert_same_rows, run_sql, run_checks_concurrently, setting

QUERIES_WITH_SQL = {
    name: query
    for name, query in plans.all_queries().items()
    if plans.get_equivalent_sql(query)
}
REPORTS = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__ == reports.__name__
]


def make_sql_check(spark, data_dir):
    def assert_matches_sql(name):
        query = QUERIES_WITH_SQL[name]
        expected = run_sql(data_dir, plans.get_equivalent_sql(query))
        assert len(expected), "an empty result would prove nothing"
        assert_same_rows(query(spark, data_dir), expected)

    return assert_matches_sql


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_tables):
    with setting(spark, BUCKET_ROWS_SETTING, "2"):
        return run_checks_concurrently(request, make_sql_check(spark, awkward_tables))


@pytest.fixture(scope="module")
def on_a_full_export(request, spark, medium_tables):
    return run_checks_concurrently(request, make_sql_check(spark, medium_tables))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_queries_match_sql_on_skewed_and_edge_case_rows(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_sql_on_full_export(on_a_full_export, name):
    on_a_full_export[name].result()
