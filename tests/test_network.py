"""Check graph jobs against Python reference results, and operators on deep and skewed graphs."""

import random
import re
from collections import Counter, defaultdict

from musterbook.analytics import crews
from musterbook.operators import graph
from musterbook.operators.skew import HotKeys
from musterbook.plans import get_equivalent_sql
from musterbook.plans.volunteers import queries
from musterbook.schemas import PERSON_KEY
from musterbook.sources.tables import Tables
from tests.compare import (
    assert_same_rows,
    fetch_reference_rows,
    records,
    run_sql,
    values,
)
from tests.samples import signup

CLAIMED_SQL = "SELECT * FROM claimed ORDER BY src_ord"


def test_identity_resolution_matches_reference(spark, any_tables):
    rows = fetch_reference_rows(any_tables, CLAIMED_SQL)
    signups_by_key = defaultdict(set)
    keys_by_signup = {}
    for row in rows:
        name = (
            row["first_name"].strip().casefold(),
            row["last_name"].strip().casefold(),
        )
        digits = re.sub("[^0-9]", "", row["phone"] or "")
        match_keys = keys_by_signup[row["src_ord"]] = [
            tuple(row[column] for column in PERSON_KEY)
        ]
        if all(name) and row["address"]:
            match_keys.append(("mail", name, row["address"]))
        if all(name) and len(digits) >= 7 and int(digits):
            match_keys.append(("phone", name, digits))
        for key in match_keys:
            signups_by_key[key].add(row["src_ord"])

    identity = {}
    for first_ord in keys_by_signup:
        stack = [first_ord]
        while stack:
            current = stack.pop()
            if current not in identity:
                identity[current] = first_ord
                stack.extend(
                    neighbor
                    for key in keys_by_signup[current]
                    for neighbor in signups_by_key[key]
                )
    identity_by_person = {
        match_keys[0]: identity[src_ord]
        for src_ord, match_keys in keys_by_signup.items()
    }
    sizes = Counter(identity_by_person.values())
    expected = [
        (*person, first_ord, sizes[first_ord])
        for person, first_ord in identity_by_person.items()
    ]
    actual = values(queries.resolve_volunteer_identities(spark, any_tables))
    assert sorted(actual) == sorted(expected)


def test_recruiter_chains_match_reference(spark, any_tables):
    recruiter = {}
    for row in fetch_reference_rows(any_tables, CLAIMED_SQL):
        if row["address"] and not recruiter.get(row["address"]):
            not_self_referral = row["recruiter"] != row["address"]
            recruiter[row["address"]] = row["recruiter"] if not_self_referral else None

    expected = []
    for address in recruiter:
        chain = [address]
        while recruiter.get(chain[-1]) and len(chain) == len(set(chain)):
            chain.append(recruiter[chain[-1]])
        root_and_depth = (
            (None, None) if recruiter.get(chain[-1]) else (chain[-1], len(chain) - 1)
        )
        expected.append((address, recruiter[address], *root_and_depth))
    assert sorted(values(queries.recruiter_chains(spark, any_tables))) == sorted(
        expected
    )


def test_recruiter_pagerank_matches_reference(spark, any_tables):
    pairs = {
        (row["address"], row["recruiter"])
        for row in fetch_reference_rows(any_tables, CLAIMED_SQL)
    }
    nodes = {node for pair in pairs for node in pair if node}
    edges = [
        (source, target)
        for source, target in pairs
        if source and target and source != target
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            value for node, value in rank.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += rank[source] / out_degree[source]
        rank = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    expected = [
        {"address": node, "recruits": in_degree[node], "influence": rank[node]}
        for node in nodes
    ]
    assert_same_rows(queries.recruiter_influence(spark, any_tables), expected)


def test_connected_components_on_path_and_star_graphs(spark, split_groups):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(200, 300))]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "node long, neighbor long")
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 999], 200
    )
    assert sorted(values(components_df)) == sorted(expected.items())


def test_find_roots_resolves_long_chain_and_excludes_cycle(spark):
    edges = [(n, n - 1) for n in range(1, 70)] + [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
    ]
    roots_df = graph.find_roots(spark.createDataFrame(edges, "node long, parent long"))
    assert sorted(values(roots_df)) == [(n, 0, n) for n in range(1, 70)]


def test_frequent_crewmates_long_schedule_path_matches_sql(spark, any_tables):
    pairs_df = crews.frequent_crewmates(
        Tables(spark, any_tables).signups, short_schedule=4
    )
    assert_same_rows(
        pairs_df, run_sql(any_tables, get_equivalent_sql(queries.frequent_crewmates))
    )


def test_large_shared_shift_does_not_merge_communities(spark, tables_of):
    rng = random.Random(0)
    rows = []
    for crew in "ABCD":
        for member in range(8):
            days = rng.sample(range(1, 7), 4)
            name, task = f"{crew}{member}", f"Post {crew} (Arena)"
            rows += [
                signup(name, task=task, shift_date=f"2025/06/0{day}") for day in days
            ]
            rows.append(signup(name, task="Parade (Arena)"))
    rows += [signup("A3", task="Extra (Hotel)"), signup("Lost", task=None)]
    rows += [signup(f"Walker {n}", task="Parade (Arena)") for n in range(300)]
    volunteers = records(queries.crew_communities(spark, tables_of(signups=rows)))
    single_shift_volunteers = [row for row in volunteers if row["shifts"] == 1]
    assert [row["crew_size"] for row in single_shift_volunteers] == [1] * 300

    crew_members = [row for row in volunteers if row["shifts"] > 1]
    assert len(crew_members) == 32
    assert len({(row["first_name"][0], row["crew_ord"]) for row in crew_members}) == 4
    assert {row["crew_size"] for row in crew_members} == {8}
    assert sorted(row["first_name"] for row in crew_members if row["is_lead"]) == [
        "A3",
        "B0",
        "C0",
        "D0",
    ]


def test_label_propagation_converges_to_fixed_point(spark, small_tables):
    _, memberships_df = crews._build_memberships(Tables(spark, small_tables).signups)
    converged_df = crews.propagate_labels_until_stable(memberships_df)
    hot_keys = {
        side: HotKeys.of(memberships_df, [side]) for side in ("person", "shift")
    }
    next_iteration_df = crews.propagate_labels_once(converged_df, hot_keys)
    columns = ("person", "shift", "person_crew", "shift_crew")
    assert (
        sorted(values(next_iteration_df, *columns))
        == sorted(values(converged_df, *columns))
        != []
    )
