"""Test that crew label propagation matches full recomputation but writes only changed labels."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musterbook.analytics import crew_votes, crews
from musterbook.scratch import CHECKPOINT_SETTING, checkpoint
from tests.compare import values


def weighted_majority_labels(votes, tie_breaker):
    weights_by_node = defaultdict(Counter)
    for node, crew, weight in votes:
        weights_by_node[node][crew] += weight
    return {
        node: max(
            (total, tie_breaker(node, crew), crew)
            for crew, total in crew_weights.items()
        )[-1]
        for node, crew_weights in weights_by_node.items()
    }


def reference_label_propagation(edges, person_degrees):
    def prefer_lowest(_, crew):
        return -crew

    shift_labels = weighted_majority_labels(
        ((s, p, person_degrees[p]) for p, s, _ in edges), prefer_lowest
    )
    while True:
        person_labels = weighted_majority_labels(
            ((p, shift_labels[s], w) for p, s, w in edges), prefer_lowest
        )
        previous, shift_labels = shift_labels, weighted_majority_labels(
            ((s, person_labels[p], w) for p, s, w in edges), prefer_lowest
        )
        if shift_labels != previous:
            continue
        crew_edges = [(person_labels[p], shift_labels[s], w) for p, s, w in edges]
        crew_edges += [(b, a, w) for a, b, w in crew_edges if a != b]
        merge_targets = weighted_majority_labels(
            crew_edges, lambda node, crew: (node == crew, crew)
        )
        if all(a == b for a, b in merge_targets.items()):
            return person_labels, shift_labels
        merged_labels = {crew: crew for crew in merge_targets}
        for a, b in [*merge_targets.items()] * len(merge_targets):
            merged_labels[a] = merged_labels[b] = min(
                merged_labels[a], merged_labels[b]
            )
        shift_labels = {s: merged_labels[crew] for s, crew in shift_labels.items()}


@pytest.mark.parametrize("broadcast_entries", [0, crew_votes.BROADCAST_ENTRIES])
def test_converged_memberships_are_not_rewritten(spark, monkeypatch, broadcast_entries):
    monkeypatch.setattr(crew_votes, "BROADCAST_ENTRIES", broadcast_entries)
    rng = random.Random(1)
    unstable_edges = {(rng.randrange(30), rng.randrange(20)) for _ in range(70)}
    edges = [*unstable_edges, *((1000 + n, 1000 + n // 500) for n in range(5000))]
    person_degrees, shift_degrees = (Counter(nodes) for nodes in zip(*edges))
    memberships_df = spark.createDataFrame(
        [(p, person_degrees[p], s, shift_degrees[s]) for p, s in edges],
        "person long, schedule long, shift long, crowd long",
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))

    converged_df = crews.propagate_labels_until_stable(checkpoint(memberships_df))
    actual = values(
        converged_df, "person", "shift", "weight", "person_crew", "shift_crew"
    )
    person_labels, shift_labels = reference_label_propagation(
        [row[:3] for row in actual], person_degrees
    )
    expected = [(p, s, person_labels[p], shift_labels[s]) for p, s in edges]
    assert sorted(row[:2] + row[3:] for row in actual) == sorted(expected)
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 1.5 * len(edges)
