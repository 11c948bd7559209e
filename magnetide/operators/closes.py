"""Window closes: the whole hours (`time_calc`) at which three-hour K windows end.

A window includes the minute that starts at its close, so 03:00 covers minutes 00:01 to 03:00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.functions.clock import (
    DAY,
    HOUR,
    HOURS_PER_DAY,
    MINUTE,
    MINUTES_PER_DAY,
    TimeLike,
    as_utc,
    floor_timestamp,
    start_of_day,
    validate_time_range,
    shift,
    to_time_slot,
    slot_start,
)
from magnetide.functions.values import with_pushdown_barrier
from magnetide.operators.lookups import filter_to_cells
from magnetide.operators.ordering import build_time_grid

CLOSE_KEYS = ["station", "time_calc"]
WINDOW_HOURS = 3
WINDOW_MINUTES = 60 * WINDOW_HOURS


def window_start(close: Column | str) -> Column:
    """Return the start of the first minute in the window ending at `close`."""
    return shift(close, -(WINDOW_MINUTES - 1) * MINUTE)


def explode_to_closes(df: DataFrame) -> DataFrame:
    """Explode each row into one row for each of the three hourly closes whose windows contain its `ts`."""
    first_close_slot = to_time_slot(shift("ts", HOUR - MINUTE), HOUR)
    exploded = df.withColumn("later", F.explode(F.lit(list(range(WINDOW_HOURS)))))
    return exploded.withColumn(
        "time_calc", slot_start(first_close_slot + F.col("later"), HOUR)
    ).drop("later")


def _filter_to_closes(df: DataFrame, closes: DataFrame) -> DataFrame:
    """Keep rows whose `time_calc`, which must be a whole hour, is in `closes` for the same station."""
    hour_slot = to_time_slot("time_calc", HOUR)
    aligned_closes = closes.filter(F.col("time_calc") == slot_start(hour_slot, HOUR))
    return filter_to_cells(
        df, aligned_closes.select("station", hour_slot.alias("slot")), hour_slot
    )


def join_to_windows(df: DataFrame, closes: DataFrame) -> DataFrame:
    """Interval-join rows to the windows of `closes`, implemented as an equi-join."""
    return _filter_to_closes(
        explode_to_closes(df).select(*CLOSE_KEYS, *df.drop(*CLOSE_KEYS).columns), closes
    )


def minutes_to_slices(window_minutes: DataFrame) -> DataFrame:
    """Convert minute rows to single-element slices with the output schema of `slice_days_by_window`."""
    return window_minutes.select(*CLOSE_KEYS, "ts", F.array("h").alias("minutes"))


def slice_days_by_window(
    days: DataFrame, closes: DataFrame, cutoff: Column | None = None
) -> DataFrame:
    """Return the slice of each day's `minutes` array that falls in each close's window.

    `ts` is the start of the slice. Minutes at or after `cutoff` are excluded, and all-null slices
    are dropped.
    """
    day_start_slot = to_time_slot(start_of_day("day"), MINUTE)
    close_offset = F.col("close")
    minute_limit = F.lit(MINUTES_PER_DAY)
    if cutoff is not None:
        minute_limit = F.least(
            to_time_slot(cutoff, MINUTE) - day_start_slot, minute_limit
        )
    candidate_offsets = [60 * hour for hour in range(HOURS_PER_DAY + WINDOW_HOURS)]
    slice_start = F.greatest(close_offset - (WINDOW_MINUTES - 1), F.lit(0))
    slice_length = F.least(close_offset + 1, "limit") - slice_start
    slice_columns = with_pushdown_barrier(
        time_calc=slot_start(F.col("start") + close_offset, MINUTE),
        ts=slot_start(F.col("start") + slice_start, MINUTE),
        minutes=F.slice("minutes", slice_start + 1, slice_length),
    )
    slices = (
        days.select(
            "station",
            "minutes",
            day_start_slot.alias("start"),
            minute_limit.cast("int").alias("limit"),
        )
        .withColumn("close", F.explode(F.lit(candidate_offsets)))
        .filter(slice_length > 0)
        .select("station", slice_columns)
        .filter(F.array_max("minutes").isNotNull())
    )
    return _filter_to_closes(slices, closes)


def build_close_grid(
    spans: DataFrame,
    step_hours: int = 1,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
) -> DataFrame:
    """Generate closes every `step_hours` from each station's `start`, floored to the hour, to its `end`.

    The `start` and `end` arguments, if given, override that bound for every station.
    """
    validate_time_range(start, end)
    if step_hours < 1:
        raise ValueError(f"the step must be at least one hour, not {step_hours}")
    start_col = F.col("start") if start is None else F.lit(as_utc(start))
    end_col = F.col("end") if end is None else F.lit(as_utc(end))
    bounds = spans.select(
        "station", floor_timestamp(start_col, HOUR).alias("start"), end_col.alias("end")
    )
    return build_time_grid(bounds, step_hours * HOUR, "time_calc")


def build_three_hourly_closes(
    spans: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None
) -> DataFrame:
    """Generate closes of non-overlapping windows from `start` (default: the start of each station's first day)."""
    return build_close_grid(
        spans.withColumn("start", floor_timestamp("start", DAY)),
        WINDOW_HOURS,
        start,
        end,
    )


def find_pending_closes(
    spans: DataFrame,
    stored: DataFrame,
    *,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    step_hours: int = WINDOW_HOURS,
    force: bool = False,
) -> DataFrame:
    """Return the grid closes missing from the `stored` K table, or all closes if `force` is set."""
    closes = build_close_grid(spans, step_hours, start, end)
    return closes if force else closes.join(stored, CLOSE_KEYS, "left_anti")
