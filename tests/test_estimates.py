"""Test that sketch-based estimates are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from musterbook.plans.estimates import queries
from tests.compare import fetch_reference_rows, values


@pytest.fixture(scope="module", params=["large_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def claims(data_dir):
    return fetch_reference_rows(
        data_dir,
        """SELECT season, shift_date, location, location_key, email, hours,
            dense_rank() OVER (ORDER BY email, who, first_name, last_name) AS person
        FROM claimed""",
    )


def close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.04 * (scale or exact))


def test_approx_headcount(spark, data_dir, claims):
    groups = defaultdict(list)
    for row in claims:
        if row["season"] and row["location"]:
            for key in product(
                [str(row["season"]), "ALL"], [row["location_key"], "ALL"]
            ):
                groups[key].append(row["person"])
    actual = values(queries.approx_headcount(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(ids)) for key, ids in groups.items()
    )
    assert all(close(row[3], len(set(groups[row[:2]]))) for row in actual)


def test_approx_rolling_volunteers(spark, data_dir, claims):
    people_by_day = defaultdict(list)
    for row in claims:
        if row["shift_date"]:
            people_by_day[row["shift_date"]].append(row["person"])
    actual = values(queries.approx_rolling_volunteers(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(ids)) for day, ids in people_by_day.items()
    )
    for day, _, *estimates in actual:
        for window_days, estimate in zip((7, 28), estimates):
            in_window = (
                ids
                for other_day, ids in people_by_day.items()
                if 0 <= (day - other_day).days < window_days
            )
            assert close(estimate, len(set().union(*in_window)))


def test_approx_workload_quantiles(spark, data_dir, claims):
    hours_by_season = defaultdict(Counter)
    for row in claims:
        if row["season"]:
            hours_by_season[row["season"]][row["person"]] += row["hours"] or 0
    actual = values(queries.approx_workload_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        product(hours_by_season, (25, 50, 75, 90, 99))
    )
    for season, percentile, num_people, hours in actual:
        totals = sorted(hours_by_season[season].values())
        min_rank = bisect_left(totals, hours - 1e-9) + 1
        max_rank = bisect_right(totals, hours + 1e-9)
        tolerance = 0.001 * num_people + 1
        assert num_people == len(totals) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile / 100 * num_people
            <= max_rank + tolerance
        )


def test_approx_heavy_emails(spark, data_dir, claims):
    exact_counts = Counter(row["email"] for row in claims)
    total = len(claims)
    actual = values(queries.approx_heavy_emails(spark, data_dir))
    assert {email for email, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for email, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            abs(estimate - exact_counts[email]) <= 0.001 * total <= exact_counts[email]
        )


def test_approx_venue_overlap(spark, data_dir, claims):
    people_by_venue = defaultdict(set)
    for row in claims:
        if row["location"]:
            people_by_venue[row["location"]].add(row["person"])
    actual = values(queries.approx_venue_overlap(spark, data_dir))
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(people_by_venue), 2)
    )
    for venue_a, venue_b, approx_union, approx_intersection in actual:
        exact_union = len(people_by_venue[venue_a] | people_by_venue[venue_b])
        assert close(approx_union, exact_union) and close(
            approx_intersection,
            len(people_by_venue[venue_a] & people_by_venue[venue_b]),
            exact_union,
        )
        assert 0 <= approx_intersection <= approx_union
