"""Anomaly scoring to prioritize signups for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from musterbook.functions.times import days_until, duration_minutes
from musterbook.operators.skew import skew_join
from musterbook.schemas import PERSON_KEY
from musterbook.scratch import checkpoint

_BASELINE_BITS = 3


def _build_log_bucket_sql(value: str) -> str:
    """Build SQL that assigns a number to one of at most 41 signed log2 buckets."""
    return f"CAST(sign({value}) * least(20, floor(log2(1 + abs({value})))) AS int)"


# Each feature is discretized into a few buckets. Nulls get their own bucket.
ANOMALY_FEATURES = {
    "hours": _build_log_bucket_sql("(hours - minutes / 60) * 4"),
    "timing": _build_log_bucket_sql("lead"),
    "contact": r"""CAST(email NOT RLIKE r'\A\s*[^@\s]+@[^@\s]+\.[^@\s]+\s*\z' AS int)
        + 2 * CAST(trim(first_name) = '' OR trim(last_name) = '' AS int)
        + 4 * CAST(trim(who) = '' AS int)
        + 8 * CAST(coalesce(phone NOT RLIKE r'\A(?=.*[1-9])(\D*\d){7}', false) AS int)""",
    "volume": _build_log_bucket_sql("signups_in_season - 1"),
    "party": _build_log_bucket_sql("spots_claimed - 1L"),
}


def score_signup_anomalies(
    signups: DataFrame, review_threshold: float = 10.0
) -> DataFrame:
    """Score each signup by the rarity of its hours, timing, contact details, volume and party size.

    Uses a histogram-based outlier score (HBOS). Each feature adds the log2 ratio of its largest
    bucket's count to that of the signup's bucket, so 10 bits means about a thousand times rarer.
    Volume buckets count each person once per season, so that a high-volume account cannot inflate
    its own bucket. ``main_reason`` is the top contributing feature, or null if the score does not
    exceed the baseline.
    """
    with_season = signups.fillna(0, ["season"])
    volumes = with_season.groupBy(*PERSON_KEY, "season").agg(
        count("*").alias("signups_in_season"), F.min("src_ord").alias("first_ord")
    )
    bucketed = checkpoint(
        skew_join(with_season, volumes, [*PERSON_KEY, "season"], row_id=["src_ord"])
        .withColumns(
            {
                "minutes": duration_minutes("start_min", "end_min"),
                "lead": days_until("signed_at", "shift_date"),
            }
        )
        .selectExpr(
            "src_ord",
            "who",
            "email",
            "src_ord = first_ord AS opens_season",
            *(
                f"concat_ws(':', '{name}', {bucket_sql}) AS {name}"
                for name, bucket_sql in ANOMALY_FEATURES.items()
            ),
        )
    )
    # The number of buckets is bounded, so all of their scores fit in one small map.
    bucket_scores = (
        bucketed.unpivot("opens_season", list(ANOMALY_FEATURES), "aspect", "band")
        .filter("aspect != 'volume' OR opens_season")
        .groupBy("aspect", "band")
        .count()
        .selectExpr(
            "band", "log2(max(count) OVER (PARTITION BY aspect) / count) AS bits"
        )
        .selectExpr("map_from_entries(collect_list(struct(band, bits)))")
    )
    lookup = checkpoint(bucket_scores).scalar()
    score_cols = [f"{name}_score" for name in ANOMALY_FEATURES]
    reasons = ", ".join(
        f"struct({name}_score AS bits, '{name}' AS name)" for name in ANOMALY_FEATURES
    )
    return (
        bucketed.withColumns(
            {f"{name}_score": lookup[col(name)] for name in ANOMALY_FEATURES}
        )
        .withColumn("score", expr(" + ".join(score_cols)))
        .selectExpr(
            "src_ord",
            "who",
            "email",
            *score_cols,
            "score",
            f"IF(score > {_BASELINE_BITS}, greatest({reasons}).name, NULL) AS main_reason",
            f"score > {review_threshold} AS needs_review",
        )
    )
