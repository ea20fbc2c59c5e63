"""Frequent pair mining and community detection for volunteers who work together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from musterbook.analytics.crew_votes import TallyDelta, VoteTally
from musterbook.operators.graph import connected_components
from musterbook.operators.ordering import add_group_ids, top_per_group
from musterbook.operators.rows import union_by_name
from musterbook.operators.skew import HotKeys, skew_join
from musterbook.schemas import PERSON_KEY, SHIFT_KEY
from musterbook.scratch import checkpoint, stage_table

SHORT_SCHEDULE_MAX_SHIFTS = 48
# Equivalent to one shift of 50 people, or two shifts of 100.
MIN_TIE_STRENGTH = 0.02


def frequent_crewmates(
    signups: DataFrame,
    min_shared: int = 3,
    short_schedule: int = SHORT_SCHEDULE_MAX_SHIFTS,
) -> DataFrame:
    """Return all pairs of people who share at least ``min_shared`` shifts of any size.

    Prefix filtering avoids a full self-join on shift. A pair with three shared shifts still shares
    two after each person's largest shift is excluded, so candidates are generated by joining on
    two-shift combinations, which are highly selective. People with more than ``short_schedule``
    shifts would produce too many combinations, so they are joined on single shifts with one more
    shift excluded. Shared shifts are then counted exactly for every candidate pair.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or everyone on a shift is a pair"
        )
    _, memberships = _build_memberships(signups)
    memberships = memberships.filter(f"crowd > 1 AND schedule >= {min_shared}")
    candidate_dfs = [
        _find_pairs_sharing_two_shifts(
            memberships.filter(f"schedule <= {short_schedule}"), min_shared - 2
        )
    ]
    if not memberships.filter(f"schedule > {short_schedule}").isEmpty():
        candidate_dfs.append(
            _find_pairs_sharing_one_shift(memberships, min_shared - 1, short_schedule)
        )
    candidates = (
        union_by_name(*candidate_dfs)
        .select("person", "schedule", "mate", "mate_schedule")
        .distinct()
    )

    # For each pair, look up the shifts of the shorter schedule in the longer one.
    candidate_shifts = checkpoint(
        skew_join(memberships.select("person", "shift"), candidates, ["person"])
    )
    shared_shifts = skew_join(
        candidate_shifts,
        memberships.selectExpr("person AS mate", "shift"),
        ["mate", "shift"],
    )
    return (
        shared_shifts.groupBy(*candidates.columns)
        .count()
        .filter(f"count >= {min_shared}")
        .selectExpr(
            "least(person, mate) AS person_a",
            "greatest(person, mate) AS person_b",
            "count AS shared_shifts",
            "count / (schedule + mate_schedule - count) AS similarity",
        )
    )


def detect_crew_communities(
    signups: DataFrame, min_tie_strength: float = MIN_TIE_STRENGTH
) -> DataFrame:
    """Assign every person with a valid shift key to one crew, and suggest a lead per crew.

    Crews come from :func:`propagate_labels_until_stable`. A person's tie strength is the sum of
    ``1 / crowd`` (inverse headcount) over their shifts that belong to their crew. Anyone below
    ``min_tie_strength``, such as a person who attended only one very large event, becomes a
    singleton crew. A crew's id is its lowest ``person_ord``; its lead has the most shifts.
    """
    persons, memberships = _build_memberships(signups)
    labels = checkpoint(
        propagate_labels_until_stable(memberships)
        .groupBy("person", "schedule", "person_crew")
        .agg(expr("sum(IF(shift_crew = person_crew, 1.0 / crowd, 0)) AS tie"))
        .selectExpr(
            "person",
            "schedule",
            f"struct(person_crew, IF(tie < {min_tie_strength}, person, NULL) AS apart) AS crew",
        )
    )
    crews = labels.groupBy("crew").agg(
        F.min("person").alias("crew_ord"),
        count("*").alias("crew_size"),
        expr("min(struct(-schedule, person)).person AS lead"),
    )
    return (
        skew_join(labels, crews, ["crew"])
        .join(persons, "person")
        .selectExpr(
            "person AS person_ord",
            *PERSON_KEY,
            "schedule AS shifts",
            "crew_ord",
            "crew_size",
            "person = lead AS is_lead",
        )
    )


def propagate_labels_until_stable(memberships: DataFrame) -> DataFrame:
    """Run label propagation on the bipartite person-shift graph until convergence.

    Each shift is initially labeled with its member who has the most shifts. Persons and shifts
    then alternately adopt the highest-weighted label among their neighbors. Once labels are stable,
    crews connected more strongly to another crew than internally are merged. Each step either
    increases the total intra-crew edge weight or lowers a label, which guarantees termination.

    Only the first round processes all nodes. Later rounds recompute those whose neighbors changed.
    """
    sides = ("person", "shift")
    hot_keys = {side: HotKeys.of(memberships, [side], sides) for side in sides}
    # Integer weights make sums order-independent. Large shifts and very active accounts weigh less.
    weighted_memberships = memberships.withColumn(
        "weight", expr("ceil(1e9 / sqrt(1D * crowd * schedule))")
    )
    initial_labels = memberships.groupBy("shift").agg(
        expr("min(struct(-schedule, person)).person AS shift_crew")
    )
    edges = weighted_memberships.select(*sides, "weight")
    labeled_edges = stage_table(
        propagate_labels_once(
            hot_keys["shift"].join(edges, initial_labels), hot_keys
        ).drop("moved")
    )
    person_tally = VoteTally(labeled_edges, "person", "shift", hot_keys["shift"])
    shift_tally = VoteTally(labeled_edges, "shift", "person", hot_keys["person"])

    def update_shift_votes(person_changes: TallyDelta) -> list[TallyDelta]:
        return [shift_tally.hear(person_changes)] if person_changes.size else []

    def propagate_shift_changes(shift_changes: TallyDelta) -> list[TallyDelta]:
        """Relabel the persons affected by ``shift_changes`` and return the shift vote deltas."""
        return (
            update_shift_votes(person_tally.choose(person_tally.hear(shift_changes)))
            if shift_changes.size
            else []
        )

    pending_deltas = update_shift_votes(person_tally.choose())
    while True:
        while pending_deltas:
            pending_deltas = propagate_shift_changes(
                shift_tally.choose(*pending_deltas)
            )
        shift_votes = shift_tally.pulls().toDF("shift", "person_crew", "weight")
        shift_crews = stage_table(shift_tally.crews())
        crew_merges = connected_components(
            _find_strongest_ties(skew_join(shift_votes, shift_crews, ["shift"]))
        )
        if crew_merges.isEmpty():
            return hot_keys["person"].join(
                hot_keys["shift"].join(weighted_memberships, shift_crews),
                person_tally.crews(),
            )
        relabeled_shifts = skew_join(
            shift_crews, crew_merges.toDF("shift_crew", "crew"), ["shift_crew"]
        )
        merge_delta = shift_tally.move(
            relabeled_shifts.selectExpr("shift AS node", "shift_crew AS before", "crew")
        )
        pending_deltas = [merge_delta, *propagate_shift_changes(merge_delta)]


def propagate_labels_once(
    labeled_edges: DataFrame, hot_keys: dict[str, HotKeys]
) -> DataFrame:
    """Update person labels, then shift labels. ``moved`` flags shifts whose label changed."""
    labeled_edges = labeled_edges.withColumn("before", col("shift_crew"))
    for side, other_side in (("person", "shift"), ("shift", "person")):
        best_labels = (
            labeled_edges.groupBy(side, f"{other_side}_crew")
            .agg(F.sum("weight").alias("pull"))
            .groupBy(side)
            .agg(
                expr(
                    f"min(struct(-pull, {other_side}_crew)).{other_side}_crew AS {side}_crew"
                )
            )
        )
        labeled_edges = hot_keys[side].join(
            labeled_edges.drop(f"{side}_crew"), best_labels
        )
    return labeled_edges.withColumn("moved", expr("shift_crew != before")).drop(
        "before"
    )


def _find_strongest_ties(labeled_edges: DataFrame) -> DataFrame:
    """Return each crew (``node``) and its most strongly connected ``neighbor``, possibly itself."""
    endpoints_sql = "stack(2, person_crew, shift_crew, nullif(shift_crew, person_crew), person_crew)"
    return (
        labeled_edges.selectExpr(f"{endpoints_sql} AS (node, neighbor)", "weight")
        .filter("node IS NOT NULL")
        .groupBy("node", "neighbor")
        .agg(F.sum("weight").alias("tie"))
        .groupBy("node")
        .agg(expr("max(struct(tie, node = neighbor, neighbor)).neighbor AS neighbor"))
    )


def _build_memberships(signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the person id lookup table and the distinct ``person, shift`` pairs.

    Each pair includes the person's shift count (``schedule``) and the shift's headcount
    (``crowd``). Each id is the lowest ``src_ord`` for that person or shift.
    """
    keyed_signups = checkpoint(signups.select("src_ord", *PERSON_KEY, *SHIFT_KEY))
    valid_key_sql = " AND ".join(f"{name} IS NOT NULL" for name in SHIFT_KEY)
    keyed_signups = checkpoint(
        add_group_ids(keyed_signups, SHIFT_KEY, "src_ord", "shift").selectExpr(
            "src_ord", *PERSON_KEY, f"IF({valid_key_sql}, shift, NULL) AS shift"
        )
    )
    keyed_signups = checkpoint(
        add_group_ids(keyed_signups, PERSON_KEY, "src_ord", "person")
    )
    memberships = pairs = checkpoint(
        keyed_signups.select("person", "shift").dropna().distinct()
    )
    for side, degree_column in (("person", "schedule"), ("shift", "crowd")):
        degrees = pairs.groupBy(side).agg(count("*").alias(degree_column))
        memberships = HotKeys.of(pairs, [side]).join(memberships, degrees)
    memberships = checkpoint(memberships.select("person", "schedule", "shift", "crowd"))
    return (
        keyed_signups.filter("opens_group").select(*PERSON_KEY, "person"),
        memberships,
    )


def _find_pairs_sharing_two_shifts(
    memberships: DataFrame, num_excluded: int
) -> DataFrame:
    shifts_by_size_sql = "sort_array(collect_list(struct(crowd, shift))).shift"
    combinations = checkpoint(
        memberships.groupBy("person", "schedule")
        .agg(expr(f"{shifts_by_size_sql} AS shifts"))
        .withColumn(
            "shifts",
            expr(f"slice(shifts, 1, greatest(size(shifts) - {num_excluded}, 0))"),
        )
        .selectExpr("*", "posexplode(shifts) AS (at, shift)")
        .selectExpr(
            "person",
            "schedule",
            "shift",
            "explode(slice(shifts, at + 2, size(shifts))) AS second",
        )
    )
    return _join_person_pairs(combinations, combinations, ["shift", "second"])


def _find_pairs_sharing_one_shift(
    memberships: DataFrame, num_excluded: int, short_schedule: int
) -> DataFrame:
    order_by = [desc("crowd"), desc("shift")]
    largest_shifts = top_per_group(
        memberships, ["person"], order_by, num_excluded, "_place"
    )
    prefix_shifts = checkpoint(
        memberships.join(largest_shifts, ["person", "shift"], "left_anti").drop("crowd")
    )
    return _join_person_pairs(
        prefix_shifts, prefix_shifts.filter(f"schedule > {short_schedule}"), ["shift"]
    )


def _join_person_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Pair people on ``join_keys``, with the shorter schedule first to avoid mirrored pairs."""
    right = right.withColumnsRenamed({"person": "mate", "schedule": "mate_schedule"})
    return skew_join(left, right.hint("merge"), join_keys).filter(
        "schedule < mate_schedule OR (schedule = mate_schedule AND person < mate)"
    )
