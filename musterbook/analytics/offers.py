"""Suggestions for filling open shifts. No capacity is reserved, so suggestions may share a slot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from musterbook.operators import seating
from musterbook.operators.cleaning import filter_valid_shift_keys
from musterbook.operators.ordering import top_per_group
from musterbook.operators.skew import HotKeys, skew_join
from musterbook.schemas import PERSON_KEY, SHIFT_KEY, VENUE_DAY_KEY
from musterbook.scratch import checkpoint

_START_KEY = (*VENUE_DAY_KEY, "start_min")


def nearest_open_shift(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find each waitlisted signup's nearest open shift by start time, at the same venue and day.

    Ties are broken by earlier start, then lowest task key. The search runs over distinct start
    minutes, so each window partition has at most 1,440 rows.
    """
    starts = (
        seating.shift_fill_status(signups, catalog)
        .groupBy(*_START_KEY)
        .agg(
            expr(
                "min(IF(open_slots > 0, struct(start_min, task_key), NULL)) AS opening"
            )
        )
    )
    window = f"PARTITION BY {', '.join(VENUE_DAY_KEY)} ORDER BY start_min"
    offers = starts.selectExpr(
        *_START_KEY,
        f"max(opening) OVER ({window}) AS earlier",
        f"min(opening) OVER ({window} DESC) AS later",
    ).selectExpr(
        *_START_KEY,
        """IF(later.start_min - start_min < start_min - earlier.start_min,
            later, coalesce(earlier, later)) AS offer""",
    )
    hot_keys = HotKeys.of(filter_valid_shift_keys(signups), _START_KEY, ["src_ord"])
    return hot_keys.join(
        seating.find_waitlisted_signups(signups, catalog), offers
    ).selectExpr(
        "src_ord",
        "offer.start_min AS offer_start_min",
        "offer.task_key AS offer_task_key",
        "offer.start_min - start_min AS minutes_moved",
    )


def stay_on_candidates(
    signups: DataFrame, catalog: DataFrame, top_n: int = 5, max_wait_minutes: int = 60
) -> DataFrame:
    """For each open shift, find seated volunteers whose day ends at that venue shortly before it.

    Candidates are ranked by wait time, then export order. Shifts with the same start share their
    candidates, and only the first ``top_n`` volunteers per end minute can qualify. The range join
    therefore matches end minutes to start minutes instead of every volunteer to every shift.
    """
    seated = seating.queue_signups(filter_valid_shift_keys(signups), catalog).filter(
        "seated AND end_min > start_min"
    )
    latest_end_first = [desc("end_min"), "src_ord"]
    last_shifts = top_per_group(
        seated, [*PERSON_KEY, "shift_date"], latest_end_first, 1, "_recency"
    )
    bin_size = max_wait_minutes + 1
    candidates = top_per_group(
        last_shifts, [*VENUE_DAY_KEY, "end_min"], ["src_ord"], top_n, "_place"
    )
    binned_candidates = candidates.selectExpr(
        *VENUE_DAY_KEY,
        "end_min",
        "src_ord",
        "email",
        f"explode(array(end_min div {bin_size}, end_min div {bin_size} + 1)) AS period",
    )

    open_shifts = checkpoint(
        seating.find_open_shifts(signups, catalog).select(*SHIFT_KEY)
    )
    eligible = (
        open_shifts.selectExpr(*_START_KEY, f"start_min div {bin_size} AS period")
        .distinct()
        .join(binned_candidates, [*VENUE_DAY_KEY, "period"])
        .withColumn("wait_minutes", expr("start_min - end_min"))
        .filter(f"wait_minutes BETWEEN 0 AND {max_wait_minutes}")
    )
    top_candidates = top_per_group(
        eligible, _START_KEY, ["wait_minutes", "src_ord"], top_n, "candidate_rank"
    )
    return skew_join(open_shifts, top_candidates, _START_KEY).select(
        *SHIFT_KEY, "candidate_rank", "src_ord", "email", "wait_minutes"
    )
