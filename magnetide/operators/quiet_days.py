"""Daily activity scores and selection of the quiet days used to fit models.

Each day is summarised once. All later day selection runs on those summaries, so the minute data is
never rescanned for another target day or lookback window.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from magnetide.functions.clock import (
    DAY,
    HOURS_PER_DAY,
    MICROSECOND,
    MINUTE,
    MINUTES_PER_DAY,
    to_utc_date,
    floor_timestamp,
    start_of_day,
)
from magnetide.functions.values import all_not_null
from magnetide.operators.ordering import repartition_across_cores, top_n_per_key
from magnetide.operators.packed import pack, aggregate_packed

STATION_DAY_KEYS = ["station", "day"]
MIN_POINTS_PER_DAY = 1200
QUIET_DAYS_PER_MONTH = 5
# Scores are rounded to this precision so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9

_DAY_SUMMARY_SCHEMA = """
    n bigint, start timestamp, end timestamp, delta_h double, level double,
    profile array<double>, minutes array<double>
"""


@dataclass(frozen=True)
class LookbackPolicy:
    """Limits for choosing a day's lookback window: the fewest months with enough quiet days."""

    min_months: int = 1
    max_months: int = 6
    min_quiet_days: int = 3
    per_month: int = QUIET_DAYS_PER_MONTH

    def __post_init__(self) -> None:
        if not 0 <= self.min_months <= self.max_months:
            raise ValueError("the look-back needs 0 <= min_months <= max_months")
        if not 1 <= self.min_quiet_days <= self.per_month:
            raise ValueError("the look-back needs 1 <= min_quiet_days <= per_month")

    @property
    def longest(self) -> timedelta:
        """An upper bound on how far before its target day a lookback window can start."""
        return self.max_months * 31 * DAY


def daily_activity(
    minutes: DataFrame, min_minutes: int = MIN_POINTS_PER_DAY
) -> DataFrame:
    """Return `n`, `delta_h` and `h_mean` per station day with at least `min_minutes` values.

    `delta_h` is the mean absolute difference between consecutive values. Differences are taken
    across missing minutes, but not across midnight.
    """
    previous_h = F.lag("h").over(Window.partitionBy("day", "station").orderBy("ts"))
    days = (
        minutes.filter(all_not_null("h"))
        .withColumn("day", to_utc_date("ts"))
        .withColumn("step", F.abs(F.col("h") - previous_h))
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg("step").alias("delta_h"),
            F.avg("h").alias("h_mean"),
        )
    )
    return filter_complete_days(days, min_minutes)


def filter_complete_days(
    days: DataFrame, min_points: int = MIN_POINTS_PER_DAY
) -> DataFrame:
    return days.filter(F.col("n") >= min_points)


def _row_medians(matrix: np.ndarray) -> np.ndarray:
    """Return the median of each row, ignoring NaNs; an all-NaN row gives NaN."""
    sorted_rows = np.sort(matrix)
    counts = (~np.isnan(matrix)).sum(axis=1)
    row_indices = np.arange(len(matrix))
    return (
        sorted_rows[row_indices, (counts - 1) // 2]
        + sorted_rows[row_indices, counts // 2]
    ) / 2


def _summarise_day(micros: np.ndarray, values: np.ndarray) -> dict:
    minute = micros // (MINUTE // MICROSECOND) % MINUTES_PER_DAY
    counts = np.bincount(minute, minlength=MINUTES_PER_DAY)
    h = np.bincount(minute, values, MINUTES_PER_DAY) / np.where(
        counts > 0, counts, np.nan
    )
    valid = h[counts > 0]
    level = _row_medians(h[None])[0]
    return {
        "n": len(valid),
        "start": int(micros.min()),
        "end": int(micros.max()),
        "delta_h": np.abs(np.diff(valid)).mean() if len(valid) > 1 else None,
        "level": level,
        "profile": _row_medians((h - level).reshape(HOURS_PER_DAY, -1)),
        "minutes": h,
    }


def summarise_days(rows: DataFrame) -> DataFrame:
    """Aggregate `station, ts, h` rows into the station-day summaries used for quiet curves and K.

    `minutes` holds the day's 1,440 minute means, of which `n` are non-null, from `start` to `end`.
    `delta_h` is their mean absolute successive difference and `level` their median. `profile` holds
    the 24 hourly medians relative to `level`. Minutes and hours with no data are null.
    """
    valid = rows.filter(all_not_null("ts", "h")).withColumn(
        "ts", floor_timestamp("ts", MINUTE)
    )
    packed_days = pack(
        valid.withColumn("day", to_utc_date("ts")), STATION_DAY_KEYS, "h", summed=True
    )
    return aggregate_packed(packed_days, _summarise_day, _DAY_SUMMARY_SCHEMA)


def explode_minutes(days: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `summarise_days` rows into non-null `station, m, h` rows, plus `passthrough_cols`."""
    values = F.posexplode("minutes").alias("m", "h")
    return days.select("station", *passthrough_cols, values).filter(all_not_null("h"))


def _activity_score() -> Column:
    return F.round("delta_h", SCORE_DECIMALS).alias("score")


def quiet_days(days: DataFrame, per_month: int = QUIET_DAYS_PER_MONTH) -> DataFrame:
    """Return the days with the lowest `delta_h` per station and `month`, with their `rank`.

    Ties are broken in favour of the earlier day.
    """
    monthly = days.select(
        "*", F.trunc("day", "month").alias("month"), _activity_score()
    )
    return top_n_per_key(
        monthly, ["station", "month"], ["score", "day"], per_month
    ).drop("score")


def on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Inner-join `rows` to `days` on the station and the UTC date of `ts`."""
    return rows.withColumn("day", to_utc_date("ts")).join(days, STATION_DAY_KEYS)


def explode_calendar_days(spans: DataFrame) -> DataFrame:
    """Return one row for each calendar `day` that overlaps a station's span."""
    days = F.explode(F.sequence(to_utc_date("start"), to_utc_date("end")))
    return spans.select("station", days.alias("day"))


def choose_lookback(
    days: DataFrame, targets: DataFrame, lookback: LookbackPolicy = LookbackPolicy()
) -> DataFrame:
    """Choose the shortest lookback window with enough scored `days` for each target station day.

    Returns `months_used`, the window from `sr_start` to `sr_end` (exclusive), and its `quiet_days`
    ordered by month and then rank; all are null if no window has enough days. A window includes
    the target day and is applied before each month's top days are taken, so a partial month also
    contributes its quietest days.
    """
    day = F.col("day")
    ranked_by_month = days.groupBy("station", F.trunc(day, "month").alias("month")).agg(
        F.sort_array(F.collect_list(F.struct(_activity_score(), day)))["day"].alias(
            "ranked"
        )
    )
    target_months = (
        targets.select(
            *STATION_DAY_KEYS,
            F.explode(lookback_month_starts(day, lookback)).alias("month"),
        )
        .join(ranked_by_month, ["station", "month"], "left")
        .transform(repartition_across_cores, *STATION_DAY_KEYS)
        .groupBy(*STATION_DAY_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "ranked")))["ranked"].alias(
                "months"
            )
        )
    )

    def build_window(num_months: Column) -> Column:
        start_day = F.add_months(day, -num_months)

        def select_quiet_days(ranked_days: Column) -> Column:
            days_in_window = F.filter(
                ranked_days, lambda candidate: candidate.between(start_day, day)
            )
            return F.slice(days_in_window, 1, lookback.per_month)

        return F.struct(
            num_months.alias("months_used"),
            F.flatten(F.transform(F.array_compact("months"), select_quiet_days)).alias(
                "quiet_days"
            ),
            start_of_day(start_day).alias("sr_start"),
            start_of_day(F.date_add(day, 1)).alias("sr_end"),
        )

    window_lengths = F.sequence(F.lit(lookback.min_months), F.lit(lookback.max_months))
    eligible_windows = F.filter(
        F.transform(window_lengths, build_window),
        lambda window: F.size(window["quiet_days"]) >= lookback.min_quiet_days,
    )
    return target_months.select(
        *STATION_DAY_KEYS, F.inline_outer(F.slice(eligible_windows, 1, 1))
    )


def lookback_month_starts(day: Column, lookback: LookbackPolicy) -> Column:
    """Return the first day of each calendar month in the longest lookback window for `day`."""
    offsets = F.sequence(F.lit(0), F.lit(lookback.max_months))
    return F.transform(
        offsets, lambda offset: F.add_months(F.trunc(day, "month"), -offset)
    )
