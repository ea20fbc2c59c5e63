"""Evaluate models on a holdout season and check that it does not leak into their predictions."""

import json
import random
from collections import Counter, defaultdict
from pathlib import Path

import pandas as pd
import pytest

from musterbook.learning.comments import SEED_WORDS
from musterbook.learning.segments import FEATURES
from musterbook.plans.models import queries
from musterbook.schemas import SHIFT_KEY
from tests import samples
from tests.compare import fetch_reference_rows, records, values
from tests.samples import shift, signup


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def read_quality_metrics(output_dir: Path) -> dict:
    return json.loads(
        "".join(part.read_text() for part in output_dir.glob("quality/*.json"))
    )


def test_no_show_model_quality(spark, medium_tables, tmp_path):
    predictions = queries.predict_no_shows(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    auc = area_under_roc(predictions.no_show, predictions.risk)
    assert auc >= 0.65
    assert predictions.risk.mean() == pytest.approx(
        predictions.no_show.mean(), abs=0.04
    )
    assert read_quality_metrics(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_turnout_forecast_accuracy(spark, medium_tables):
    forecast = queries.expected_turnout(spark, medium_tables).toPandas()
    turnout_sql = f"""SELECT {", ".join(SHIFT_KEY)}, count(*) AS seated, count(checkin_raw) AS came
        FROM claimed WHERE claimed.seated AND season >= 2026 GROUP BY ALL"""
    actual = pd.DataFrame(fetch_reference_rows(medium_tables, turnout_sql))
    joined = forecast.merge(actual, on=[*SHIFT_KEY, "seated"])
    assert len(joined) == len(forecast) == len(actual)
    assert joined.expected_present.sum() == pytest.approx(joined.came.sum(), rel=0.05)
    assert joined.stand_ins.between(0, joined.waiting).all()
    baseline_gap = joined.slots - joined.came
    gap_with_stand_ins = joined.slots - joined.came - joined.stand_ins
    assert gap_with_stand_ins.abs().sum() < baseline_gap.abs().sum()


def test_shift_fill_forecast_beats_constant_baseline(spark, medium_tables, tmp_path):
    predictions = queries.forecast_shift_fill(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    mean_fill_sql = (
        "SELECT avg(filled_slots / slots) AS fill FROM shift_status WHERE slots > 0"
    )
    [baseline] = fetch_reference_rows(
        medium_tables, f"{mean_fill_sql} AND year(shift_date) < 2026"
    )
    mse = ((predictions.predicted_fill - predictions.actual_fill) ** 2).mean()
    baseline_mse = ((baseline["fill"] - predictions.actual_fill) ** 2).mean()
    assert predictions.predicted_fill.between(0, 1).all()
    assert mse <= 0.9 * baseline_mse
    assert read_quality_metrics(tmp_path)["constant_forecast_error"] == pytest.approx(
        baseline_mse
    )


def test_returning_volunteer_model_quality(spark, medium_tables):
    predictions = queries.predict_returning_volunteers(spark, medium_tables).toPandas()
    assert area_under_roc(predictions.returned, predictions.chance) >= 0.66


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.predict_no_shows, "no_show"),
        (queries.forecast_shift_fill, "actual_fill"),
        (queries.predict_returning_volunteers, "returned"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_tables, tables_of, query, outcome
):
    tables = samples.make_edge_case_rows(seed=1)
    overrides = {"checkin_raw": None} if outcome == "no_show" else {"who": None}
    tables["signups"] = [
        row | overrides if (row["shift_date"] or "").startswith("2026") else row
        for row in tables["signups"]
    ]
    before, after = (
        query(spark, data_dir) for data_dir in (awkward_tables, tables_of(**tables))
    )
    assert sorted(values(before, outcome)) != sorted(values(after, outcome))
    before, after = (sorted(values(df.drop(outcome))) for df in (before, after))
    assert [row[:-1] for row in before] == [row[:-1] for row in after]
    assert [row[-1] for row in before] == pytest.approx(
        [row[-1] for row in after], abs=1e-9
    )


def test_predicts_constant_without_training_data(spark, tables_of):
    holdout_date = {"shift_date": "2026/06/01"}
    data_dir = tables_of(
        signups=[signup("Amy", **holdout_date)], shifts=[shift(2, **holdout_date)]
    )
    assert values(queries.predict_no_shows(spark, data_dir)) == [(1, True, 0.5)]
    assert values(queries.forecast_shift_fill(spark, data_dir), "predicted_fill") == [
        (0.5,)
    ]


def test_volunteer_segmentation_quality(spark, medium_tables, tmp_path):
    volunteers = queries.volunteer_segments(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    features = volunteers[list(FEATURES)]
    within_cluster_sse = (
        ((features - features.groupby(volunteers.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert within_cluster_sse <= 0.33 * ((features - features.mean()) ** 2).sum().sum()
    assert volunteers.groupby(list(FEATURES)).segment.nunique().max() == 1
    centers_df = spark.read.parquet(f"{tmp_path}/centers")
    assert dict(values(centers_df, "segment", "people")) == Counter(volunteers.segment)


def roles_by_email(data_dir):
    train_roles = defaultdict(set)
    holdout_roles = defaultdict(set)
    for row in fetch_reference_rows(
        data_dir, "SELECT address, role, season FROM claimed"
    ):
        if None not in row.values():
            (train_roles if row["season"] < 2026 else holdout_roles)[
                row["address"]
            ].add(row["role"])
    offered_rows = fetch_reference_rows(
        data_dir, "SELECT role FROM offer WHERE season >= 2026"
    )
    return train_roles, holdout_roles, {row["role"] for row in offered_rows}


def run_and_validate_recommendations(spark, data_dir, output_dir=None):
    train_roles, _, offered_roles = roles_by_email(data_dir)
    recommendations = {email: [] for email in train_roles}
    for email, rank, role in sorted(
        values(queries.recommend_roles(spark, data_dir, output_dir))
    ):
        recommendations[email].append(role)
        assert rank == len(set(recommendations[email]))
    for email, roles in recommendations.items():
        eligible_roles = offered_roles - train_roles[email]
        assert set(roles) <= eligible_roles and len(roles) == min(
            3, len(eligible_roles)
        )
    return recommendations


def test_role_recommendations_beat_popularity_baseline(spark, medium_tables, tmp_path):
    recommendations = run_and_validate_recommendations(
        spark, medium_tables, str(tmp_path)
    )
    train_roles, holdout_roles, offered_roles = roles_by_email(medium_tables)
    popularity = Counter(role for roles in train_roles.values() for role in roles)
    ranking = sorted(offered_roles, key=lambda role: (-popularity[role], role))
    baseline = {
        email: [role for role in ranking if role not in train_roles[email]][:3]
        for email in train_roles
    }
    hits, baseline_hits = (
        sum(
            bool(holdout_roles[email] & set(roles))
            for email, roles in predictions.items()
        )
        for predictions in (recommendations, baseline)
    )
    num_testable = sum(
        bool(holdout_roles[email] & offered_roles - train_roles[email])
        for email in train_roles
    )
    assert hits > baseline_hits
    assert read_quality_metrics(tmp_path) == pytest.approx(
        {
            "testable_addresses": num_testable,
            "hit_rate": hits / num_testable,
            "popular_hit_rate": baseline_hits / num_testable,
        }
    )


def test_recommendations_with_few_eligible_roles(spark, awkward_tables, split_groups):
    assert {
        len(roles)
        for roles in run_and_validate_recommendations(spark, awkward_tables).values()
    } - {3}


def test_venue_suggestion_accuracy(spark, medium_tables):
    rules = fetch_reference_rows(medium_tables, "SELECT * FROM venue_rules")
    suggestions = records(queries.suggest_unknown_venues(spark, medium_tables))
    is_correct = []
    for row in suggestions:
        task = row["task"].casefold()
        expected_venues = {
            rule["location"].casefold()
            for rule in rules
            if rule["keyword"].casefold() in task
        }
        if expected_venues:
            is_correct.append(row["suggested_location"] in expected_venues)
    assert all(0 <= row["confidence"] <= 1 for row in suggestions)
    assert len(is_correct) >= 15 and sum(is_correct) >= 0.9 * len(is_correct)


def test_suggests_venue_for_every_unmatched_task_when_catalog_exists(spark, tables_of):
    unmatched = [
        signup("Amy", task=task)
        for task in ("desk (hotl)", "DESK (HOTL)", "", "日陰", None)
    ]
    hotel_shift = shift(1, task="Desk (Hotel)", location=" HOTEL")
    catalog = [shift(1), shift(1, task="Door (Arena)"), hotel_shift]
    actual_df = queries.suggest_unknown_venues(
        spark, tables_of(signups=unmatched, shifts=catalog)
    )
    assert dict(values(actual_df, "task", "suggested_location")) == {
        "desk (hotl)": "hotel",
        "DESK (HOTL)": "hotel",
        "": "arena",
        "日陰": "arena",
    }
    no_catalog_df = queries.suggest_unknown_venues(
        spark, tables_of(signups=unmatched[:1])
    )
    assert values(no_catalog_df) == [("desk (hotl)", 1, None, None)]


def test_classifies_comment_topics(spark, tables_of):
    # Synthetic comments. "Celiac" is not a seed word and must be learned from its first three uses.
    topics_by_comment = {
        "Need a WHEELCHAIR ramp": {"access"},
        "no nuts, coming by bus\nplease pair me with Bo": {"food", "travel", "pairing"},
        "celiac so no gluten": {"food"},
        "celiac lunch": {"food"},
        "a celiac meal": {"food"},
        "I am celiac": {"food"},
        "please pair me with Cy. please pair me with Di": {"pairing"},
        "vegan, please": {"food", "other"},
        "two ALLERGIES; on crutches": {"food", "access"},
        "Sat and Sun only": {"other"},
        "🙂": {"other"},
        "well. " * 5000 + "the waiver is attached": {"other", "paperwork"},
        " ": set(),
        None: set(),
    }
    data_dir = tables_of(
        signups=[signup("Amy", comment=comment) for comment in topics_by_comment]
    )
    actual = values(queries.comment_topics(spark, data_dir), "src_ord", "topic")
    expected = [
        (n, topic)
        for n, topics in enumerate(topics_by_comment.values(), 1)
        for topic in topics
    ]
    assert sorted(actual) == sorted(expected)


def test_classifies_comments_without_seed_words(spark, tables_of):
    # Synthetic vocabulary: direct words co-occur with seed words, while indirect words
    # only co-occur with other synthetic words.
    rng, training, holdout = random.Random(0), [], {}

    def make_words(count):
        return ["".join(rng.choices("bdgkmpvzaeiou", k=7)) for _ in range(count)]

    def make_comment(*vocabs):
        return " ".join(
            rng.choice(vocab) for vocab in [*vocabs, neutral_words, neutral_words]
        )

    neutral_words = make_words(12)
    for topic, seed_words in SEED_WORDS.items():
        direct_words, indirect_words = make_words(6), make_words(6)
        training += [make_comment(seed_words.split(), direct_words) for _ in range(60)]
        training += [make_comment(direct_words, indirect_words) for _ in range(40)]
        holdout |= {
            make_comment(vocab): topic
            for vocab in (direct_words, indirect_words)
            for _ in range(6)
        }
    holdout |= {make_comment(): "other" for _ in range(10)}

    data_dir = tables_of(
        signups=[signup("Amy", comment=text) for text in [*holdout, *training]]
    )
    predictions = dict(
        values(queries.comment_topics(spark, data_dir), "first_clause", "topic")
    )
    assert sum(
        predictions[text] == topic for text, topic in holdout.items()
    ) >= 0.9 * len(holdout)


def test_flags_injected_anomalies_for_review(spark, tables_of):
    anomalies = {
        "hours": signup("Hal", hours=180.0),
        "timing": signup("Tim", signup_raw="2025/09/01 08:00:00"),
        "contact": signup("Con", email="not an address", phone="ask me"),
        "party": signup("Pam", spots_claimed=2**31 - 1),
    }
    # One account holds a third of the rows.
    high_volume = [signup("Desk")] * 1000
    normal = [signup(f"P{n}") for n in range(2000)]
    data_dir = tables_of(signups=[*anomalies.values(), *high_volume, *normal])
    scored_df = queries.suspicious_signups(spark, data_dir)
    actual = values(scored_df.orderBy("src_ord"), "main_reason", "needs_review")
    assert actual[:4] == [(reason, True) for reason in anomalies]
    assert actual[4:] == [("volume", True)] * len(high_volume) + [(None, False)] * len(
        normal
    )


def test_every_edge_case_signup_has_finite_anomaly_score(
    spark, awkward_tables, split_groups
):
    scores = dict(
        values(queries.suspicious_signups(spark, awkward_tables), "src_ord", "score")
    )
    assert set(scores) == {
        row["src_ord"] for row in fetch_reference_rows(awkward_tables, "FROM claimed")
    }
    assert all(0 <= score < 100 for score in scores.values())
