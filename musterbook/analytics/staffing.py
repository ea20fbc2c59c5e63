"""Staffing coverage and attendance reports by venue and time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    sequence,
    unix_seconds,
    year,
)

from musterbook.functions import times
from musterbook.functions.text import to_sql_literal
from musterbook.operators import seating
from musterbook.operators.cleaning import filter_valid_shift_keys, to_time_spans
from musterbook.operators.ordering import (
    max_before,
    add_running_aggregates,
    sum_before,
    top_per_group,
)
from musterbook.operators.rows import sum_by
from musterbook.operators.skew import repartition_by_row_count
from musterbook.schemas import PERSON_KEY, VENUE_TASK_KEY, SHIFT_KEY, VENUE_DAY_KEY
from musterbook.scratch import checkpoint

# Start and end of each meal, in minutes after midnight.
MEAL_WINDOWS = {"breakfast": (360, 480), "lunch": (720, 780), "dinner": (1080, 1140)}


def staffing_timeline(
    signups: DataFrame, catalog: DataFrame, step_minutes: int = 15
) -> DataFrame:
    """Count required and filled slots per venue every ``step_minutes`` while any slot is active."""
    tick_ranges = to_time_spans(
        seating.count_filled_slots(signups, catalog)
    ).selectExpr(
        "location_key",
        f"ceil(span_start / {step_minutes}) AS first_tick",
        f"ceil(span_end / {step_minutes}) - 1 AS last_tick",
        "spots AS slots_on",
        "filled AS filled_on",
    )
    samples = (
        sum_by(
            ["location_key", "first_tick", "last_tick"],
            tick_ranges.filter("first_tick <= last_tick"),
        )
        .withColumn("tick", explode(sequence("first_tick", "last_tick")))
        .selectExpr(
            "location_key",
            f"timestamp_seconds(tick * {step_minutes * 60}) AS moment",
            "slots_on",
            "filled_on",
        )
    )
    return sum_by(["location_key", "moment"], samples)


def unstaffed_gaps(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find the maximal intervals per venue and task in which slots are active but all unfilled."""
    boundaries = to_time_spans(seating.count_filled_slots(signups, catalog)).selectExpr(
        *VENUE_TASK_KEY,
        "filled",
        "stack(2, span_start, 1, span_end, -1) AS (minute, needed)",
    )
    deltas = boundaries.selectExpr(
        *VENUE_TASK_KEY, "minute", "needed", "IF(filled > 0, needed, 0) AS staffed"
    )
    gap_before = "(needed_before > 0 AND staffed_before = 0)"
    gap_after = "(needed_before + needed > 0 AND staffed_before + staffed = 0)"
    running_totals = add_running_aggregates(
        checkpoint(sum_by([*VENUE_TASK_KEY, "minute"], deltas)),
        VENUE_TASK_KEY,
        ["minute"],
        {
            "needed_before": sum_before("needed"),
            "staffed_before": sum_before("staffed"),
        },
        {"opened": max_before(f"IF({gap_after} AND NOT {gap_before}, minute, NULL)")},
    )
    return running_totals.filter(f"{gap_before} AND NOT {gap_after}").select(
        *VENUE_TASK_KEY,
        times.epoch_minutes_to_timestamp("opened").alias("gap_start"),
        times.epoch_minutes_to_timestamp("minute").alias("gap_end"),
        expr("minute - opened AS gap_minutes"),
    )


def most_understaffed_shifts(
    signups: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top shifts by open slots per venue and day, with their share of that total."""
    open_shifts = seating.find_open_shifts(signups, catalog)
    day_totals = open_shifts.groupBy(*VENUE_DAY_KEY).agg(
        F.sum("open_slots").alias("open_that_day")
    )
    most_open_first = [desc("open_slots"), "start_min", "task_key"]
    return (
        top_per_group(open_shifts, VENUE_DAY_KEY, most_open_first, top_n, "need_rank")
        .join(day_totals, list(VENUE_DAY_KEY))
        .selectExpr(
            *SHIFT_KEY,
            "need_rank",
            "slots",
            "open_slots",
            "open_slots / open_that_day AS share_of_open",
        )
    )


def coverage_cube(signups: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate slots, hours and distinct volunteers over a cube of season, venue and role."""
    dimensions = ("season", "location_key", "role")
    slot_usage = (
        seating.compute_slot_usage(signups, catalog)
        .withColumn(
            "minutes", times.duration_minutes("start_min", "end_min").cast("bigint")
        )
        .selectExpr(
            "lpad(year(shift_date), 4, '0') AS season",
            "location_key",
            "substring_index(task_key, ' - ', 1) AS role",
            *PERSON_KEY,
            "spots",
            "filled_slots",
            "spots * minutes AS slot_minutes",
            "(spots - open_slots) * minutes AS filled_minutes",
        )
    )
    dimension_exprs = (
        f"IF(getbit(left_out, {bit}) = 1, 'ALL', {name}) AS {name}"
        for bit, name in enumerate(dimensions)
    )
    measures = ("spots", "filled_slots", "slot_minutes", "filled_minutes")
    # A distinct count under CUBE shuffles every person once per grouping set. Partitioning by
    # person deduplicates within each partition, so the final shuffle carries only partial counts.
    per_person = checkpoint(sum_by([*dimensions, *PERSON_KEY], slot_usage))
    num_grouping_sets = 2 ** len(dimensions)
    per_grouping_set = (
        repartition_by_row_count(
            per_person, PERSON_KEY, per_person.count() * num_grouping_sets
        )
        .withColumn("left_out", expr(f"explode(sequence(0, {num_grouping_sets - 1}))"))
        .selectExpr(*dimension_exprs, *PERSON_KEY, *measures)
    )
    return (
        sum_by([*dimensions, *PERSON_KEY], per_grouping_set)
        .groupBy(*dimensions)
        .agg(
            F.sum("spots").alias("total_slots"),
            F.sum("filled_slots").alias("filled_slots"),
            expr("sum(filled_slots) / sum(spots) AS fill_ratio"),
            count("who").alias("volunteers"),
            expr("sum(slot_minutes) / 60 AS slot_hours"),
            expr("sum(filled_minutes) / 60 AS filled_hours"),
        )
    )


def fill_curve(
    signups: DataFrame, catalog: DataFrame, horizons: Sequence[int] = (60, 30, 14, 7, 0)
) -> DataFrame:
    """Compute the fill ratio per season and venue at each horizon, in days before the shift."""
    horizon_flags = (
        filter_valid_shift_keys(signups)
        .withColumn("lead", times.days_until("signed_at", "shift_date"))
        .selectExpr(
            *SHIFT_KEY, *(f"IF(lead >= {days}, 1, 0) AS by_{days}" for days in horizons)
        )
    )
    stack_args = ", ".join(f"{days}, by_{days}" for days in horizons)
    return (
        sum_by(SHIFT_KEY, seating.select_capacity(catalog), horizon_flags)
        .filter("slots > 0")
        .groupBy(year("shift_date").alias("season"), "location_key")
        .agg(
            F.sum("slots").alias("total_slots"),
            *(expr(f"sum(least(slots, by_{days})) AS by_{days}") for days in horizons),
        )
        .selectExpr(
            "season",
            "location_key",
            f"stack({len(horizons)}, {stack_args}) AS (days_before, filled_slots)",
            "total_slots",
        )
        .withColumn("fill_ratio", expr("filled_slots / total_slots"))
    )


def meal_counts(
    signups: DataFrame,
    catalog: DataFrame,
    meal_windows: Mapping[str, tuple[int, int]] = MEAL_WINDOWS,
) -> DataFrame:
    """Count distinct seated volunteers whose signup span overlaps each meal, per day and venue."""
    stack_args = ", ".join(
        f"{to_sql_literal(meal)}, date_add(shift_date, {day_offset}), {start_min}, {end_min}"
        for meal, (start_min, end_min) in meal_windows.items()
        for day_offset in (0, 1)
    )
    midnight_sql = f"unix_date(meal_date) * {times.MINUTES_PER_DAY}L"
    return (
        to_time_spans(
            seating.queue_signups(filter_valid_shift_keys(signups), catalog).filter(
                "seated"
            )
        )
        .selectExpr(
            "*",
            f"stack({2 * len(meal_windows)}, {stack_args}) AS (meal, meal_date, opens, closes)",
        )
        .filter(
            f"span_start < {midnight_sql} + closes AND {midnight_sql} + opens < span_end"
        )
        .groupBy("meal_date", "location_key", "meal")
        .agg(count_distinct(*PERSON_KEY).alias("portions"))
    )


def attendance_report(
    signups: DataFrame, catalog: DataFrame, grace_minutes: int = 10
) -> DataFrame:
    """Summarize no-shows and late arrivals among seated volunteers, per day and venue.

    Any non-null check-in counts as attendance, but a delay requires a parseable timestamp.
    """
    checkin_seconds = unix_seconds(times.parse_moment("checkin_raw"))
    attendance = filter_valid_shift_keys(signups).withColumns(
        {
            "no_show": isnull("checkin_raw"),
            "delay_seconds": checkin_seconds
            - times.to_epoch_minutes("shift_date", "start_min") * 60,
        }
    )
    return (
        seating.queue_signups(attendance, catalog)
        .filter("seated")
        .groupBy(*VENUE_DAY_KEY)
        .agg(
            count("*").alias("seated"),
            count_if("no_show").alias("no_shows"),
            expr("count_if(no_show) / count(*) AS no_show_rate"),
            expr(f"count_if(delay_seconds > {grace_minutes * 60}) AS late_arrivals"),
            expr("avg(delay_seconds) / 60 AS mean_delay_minutes"),
        )
    )
