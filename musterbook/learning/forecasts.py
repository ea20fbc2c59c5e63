"""Forecasts for an upcoming season, trained on earlier seasons and evaluated against actuals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count_if, expr

from musterbook.functions.times import days_until
from musterbook.learning import training
from musterbook.operators import seating
from musterbook.operators.cleaning import filter_valid_shift_keys
from musterbook.operators.skew import skew_join
from musterbook.schemas import SHIFT_KEY
from musterbook.scratch import checkpoint

_SHIFT_FEATURES = {
    "role": "substring_index(task_key, ' - ', 1)",
    "hour": "CAST(start_min div 60 AS string)",
    "weekday": "CAST(weekday(shift_date) AS string)",
}
_NO_SHOW_FEATURES = {
    **_SHIFT_FEATURES,
    "log_lead": "coalesce(ln(1 + greatest(lead, 0)), 0) - 3",
    "lead_unknown": "lead IS NULL",
    "gave_phone": "phone IS NOT NULL",
    "entered_by_lead": "assigners IS NOT NULL",
    # Both rates are shrunk towards zero for volunteers with little history.
    "missed_before": "coalesce(missed / (seen + 3), 0)",
    "came_before": "coalesce((seen - missed) / (seen + 3), 0)",
}
_FILL_FEATURES = {
    **_SHIFT_FEATURES,
    "venue": "location_key",
    "meet": "substring_index(substring_index(task_key, ' - ', -1), ' (', 1)",
    "log_slots": "ln(slots) - 2",
}
_RETURN_FEATURES = {
    "log_signups": "ln(count(*))",
    "log_days": "ln(count(DISTINCT shift_date))",
    "checkin_share": "count(checkin_raw) / count(*)",
    "entered_share": "count(assigners) / count(*)",
    "recruited": "count(requester) > 0",
    "gave_phone": "count(phone) > 0",
    "log_lead": "coalesce(avg(ln(1 + greatest(lead, 0))), 0) - 3",
    "mail_domain": "substring_index(address, '@', -1)",
}


def predict_no_shows(signups: DataFrame, season: int, output_dir: str) -> DataFrame:
    """Predict the no-show probability (``risk``) of each signup from ``season`` onward.

    Features cover the shift, how the signup was made, and prior attendance for the same email and
    name. Check-ins from ``season`` onward are excluded from that history to avoid label leakage.
    """
    valid_signups = filter_valid_shift_keys(signups).withColumn(
        "lead", days_until("signed_at", "shift_date")
    )
    join_keys = ["email", "who", "season"]
    prior_window = """OVER (PARTITION BY email, who ORDER BY season
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    attendance = (
        valid_signups.groupBy(*join_keys)
        .agg(
            expr(f"count_if(season < {season}) AS seen"),
            expr(f"count_if(season < {season} AND checkin_raw IS NULL) AS missed"),
        )
        .selectExpr(
            *join_keys,
            f"sum(seen) {prior_window} AS seen",
            f"sum(missed) {prior_window} AS missed",
        )
    )
    examples = checkpoint(
        skew_join(valid_signups, attendance, join_keys, row_id=["src_ord"]).selectExpr(
            "src_ord",
            "season",
            "CAST(checkin_raw IS NULL AS double) AS label",
            *_to_select_exprs(_NO_SHOW_FEATURES),
        )
    )
    scored = training.predict_probability(
        *_split_by_season(examples, season), _NO_SHOW_FEATURES, output_dir
    )
    training.report_ranking_quality(scored, output_dir)
    return scored.selectExpr("src_ord", "label = 1 AS no_show", "estimate AS risk")


def estimate_turnout(
    signups: DataFrame, catalog: DataFrame, risks: DataFrame
) -> DataFrame:
    """Estimate attendance among each shift's assigned volunteers from :func:`predict_no_shows`.

    ``stand_ins`` is the number of waitlisted volunteers to invite to cover expected no-shows.
    """
    scored = seating.queue_signups(filter_valid_shift_keys(signups), catalog).join(
        risks, "src_ord"
    )
    return (
        scored.filter("slots > 0")
        .groupBy(*SHIFT_KEY, "slots")
        .agg(
            count_if("seated").alias("seated"),
            expr("count_if(NOT seated) AS waiting"),
            expr("sum(IF(seated, 1 - risk, 0)) AS expected_present"),
        )
        .withColumn(
            "stand_ins", expr("least(waiting, floor(seated - expected_present + 0.5))")
        )
    )


def forecast_shift_fill(
    signups: DataFrame, catalog: DataFrame, season: int, output_dir: str
) -> DataFrame:
    """Predict the fill rate of each shift from ``season`` onward, using only catalog features."""
    examples = checkpoint(
        seating.shift_fill_status(signups, catalog)
        .filter("slots > 0")
        .selectExpr(
            *SHIFT_KEY,
            "slots",
            "year(shift_date) AS season",
            "filled_slots / slots AS label",
            *_to_select_exprs(_FILL_FEATURES),
        )
    )
    train_df, test_df = _split_by_season(examples, season)
    scored = training.predict_share(train_df, test_df, _FILL_FEATURES, output_dir)
    mean_fill_rate = train_df.agg(avg("label")).scalar()
    metrics = scored.withColumn("usual_fill", mean_fill_rate).selectExpr(
        "count(*) AS scored_rows",
        "avg(pow(estimate - label, 2)) AS mean_squared_error",
        "avg(pow(usual_fill - label, 2)) AS constant_forecast_error",
    )
    training.report_quality(metrics, output_dir)
    return scored.selectExpr(
        *SHIFT_KEY, "slots", "label AS actual_fill", "estimate AS predicted_fill"
    )


def predict_returning_volunteers(
    signups: DataFrame, season: int, output_dir: str
) -> DataFrame:
    """Predict the ``chance`` that each address active in the prior year returns for ``season``.

    The model is trained on retention from ``season - 2`` to ``season - 1``.
    """
    activity = (
        signups.filter(
            f"address IS NOT NULL AND season BETWEEN {season - 2} AND {season}"
        )
        .withColumn("lead", days_until("signed_at", "shift_date"))
        .groupBy("address", "season")
        .agg(*map(expr, _to_select_exprs(_RETURN_FEATURES)))
    )
    is_retained = (
        "lead(season) OVER (PARTITION BY address ORDER BY season) <=> season + 1"
    )
    examples = checkpoint(
        activity.withColumn("label", expr(is_retained).cast("double")).filter(
            f"season < {season}"
        )
    )
    train_df, test_df = _split_by_season(examples, season - 1)
    scored = training.predict_probability(
        train_df, test_df, _RETURN_FEATURES, output_dir, penalty=1
    )
    training.report_ranking_quality(scored, output_dir)
    return scored.selectExpr("address", "label = 1 AS returned", "estimate AS chance")


def _to_select_exprs(features: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in features.items()]


def _split_by_season(examples: DataFrame, season: int) -> tuple[DataFrame, DataFrame]:
    return examples.filter(f"season < {season}"), examples.filter(f"season >= {season}")
