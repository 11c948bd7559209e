"""Data quality checks on raw and derived data: outages, coverage, distributions and consistency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from magnetide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_utc_date,
    floor_timestamp,
    hour_of_day,
    to_utc_month,
    seconds_between,
    to_time_slot,
    slot_start,
)
from magnetide.functions.geomagnetic import total_field
from magnetide.functions.values import all_not_null
from magnetide.operators.asof import with_total_field
from magnetide.operators.closes import (
    CLOSE_KEYS,
    WINDOW_MINUTES,
    build_close_grid,
    slice_days_by_window,
    window_start,
)
from magnetide.operators.linear_model import (
    LIVE_WAIT,
    is_on_time,
    residual,
    join_models,
)
from magnetide.operators.minutes import aggregate_raw_minutes, get_station_spans
from magnetide.operators.ordering import with_lead_columns
from magnetide.operators.quiet_days import summarise_days
from magnetide.operators.samples import (
    Readings,
    add_absolute_field,
    filter_from_cutover,
    get_time_bounds,
    join_station_settings,
)
from magnetide.scratch import materialize

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
DEFAULT_WAITS = (LIVE_WAIT, 15 * SECOND, MINUTE, 10 * MINUTE, HOUR, DAY)


def find_data_gaps(samples: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Find gaps longer than `min_seconds` between a station's consecutive non-null samples.

    Such a gap cannot fit within a minute, so only each minute's first and last timestamps are sorted.
    """
    if min_seconds < 60:
        raise ValueError("gaps shorter than a minute are not outages")
    minute_bounds = (
        samples.filter(all_not_null("ts", "x"))
        .groupBy("station", to_time_slot("ts", MINUTE))
        .agg(F.min("ts").alias("ts"), F.max("ts").alias("last_before"))
        .select("station", "ts", "last_before")
    )
    return (
        with_lead_columns(materialize(minute_bounds, "minute-edges"))
        .select(
            "station",
            "last_before",
            F.col("next_ts").alias("first_after"),
            seconds_between("last_before", "next_ts").alias("gap_seconds"),
            (to_time_slot("next_ts", MINUTE) - to_time_slot("ts", MINUTE) - 1).alias(
                "empty_minutes"
            ),
        )
        .filter(F.col("gap_seconds") > min_seconds)
    )


def compute_window_coverage(
    readings: Readings, closes: DataFrame | None = None
) -> DataFrame:
    """Count the minutes with a valid H in each close's window. `closes` defaults to an hourly grid.

    The `minutes` column holds the window's 180 values without despiking, with nulls where missing.
    """
    if closes is not None:
        first_close, last_close = get_time_bounds(closes, "time_calc")
        readings = readings.between(
            first_close - WINDOW_MINUTES * MINUTE, last_close + MINUTE
        )
    live = filter_from_cutover(
        aggregate_raw_minutes(readings.variometer, readings.stations), readings.stations
    )
    archived = readings.archived().filter(all_not_null("h"))
    all_minutes = archived.unionByName(materialize(live.drop("n"), "live-minutes"))
    closes = materialize(
        build_close_grid(get_station_spans(all_minutes)) if closes is None else closes,
        "closes",
    )

    # A window has at most two slices, split at midnight.
    grouped_slices = slice_days_by_window(summarise_days(all_minutes), closes).groupBy(
        *CLOSE_KEYS
    )
    windows = grouped_slices.agg(
        F.sort_array(F.collect_list(F.struct("ts", "minutes"))).alias("parts")
    )
    start_slot = to_time_slot(window_start("time_calc"), MINUTE)
    left_pad_length = (to_time_slot(F.get("parts", 0)["ts"], MINUTE) - start_slot).cast(
        "int"
    )
    null_array = F.array_repeat(F.lit(None).cast("double"), WINDOW_MINUTES)
    padded = F.concat(
        F.slice(null_array, 1, left_pad_length), F.flatten("parts.minutes"), null_array
    )
    valid_positions = F.transform(
        "minutes", lambda h, position: F.when(h.isNotNull(), position)
    )
    return (
        closes.join(windows, CLOSE_KEYS, "left")
        .withColumn(
            "minutes", F.coalesce(F.slice(padded, 1, WINDOW_MINUTES), null_array)
        )
        .withColumn("valid", F.array_compact(valid_positions))
        .select(
            "station",
            F.col("time_calc").alias("window_end"),
            window_start("time_calc").alias("window_start"),
            F.size("valid").alias("n_valid"),
            F.lit(WINDOW_MINUTES).alias("n_expected"),
            (F.size("valid") / WINDOW_MINUTES).alias("coverage"),
            slot_start(start_slot + F.array_min("valid"), MINUTE).alias("first_valid"),
            slot_start(start_slot + F.array_max("valid"), MINUTE).alias("last_valid"),
            "minutes",
        )
    )


def compute_spike_rates(minutes: DataFrame) -> DataFrame:
    """Compute spike counts, rate and worst minute per station and day from `aggregate_despiked_minutes`."""
    has_spikes = F.col("n_spikes") > 0
    return minutes.groupBy("station", to_utc_date("ts").alias("day")).agg(
        F.sum("n").alias("n_samples"),
        F.sum("n_spikes").alias("n_spikes"),
        (F.sum("n_spikes") / F.sum("n")).alias("spike_share"),
        F.count_if(has_spikes).alias("minutes_affected"),
        F.min(F.when(has_spikes, F.struct(-F.col("n_spikes"), "ts")))["ts"].alias(
            "worst_minute"
        ),
    )


def count_late_data_by_wait(
    samples: DataFrame, waits: Sequence[timedelta] = DEFAULT_WAITS
) -> DataFrame:
    """Count the samples and minutes that would be late, per station and allowed lateness (`wait_seconds`).

    All `waits` are evaluated in a single pass over the samples.
    """
    late_counts = F.map_from_arrays(
        F.lit([wait // SECOND for wait in waits]),
        F.array(*(F.count_if(~is_on_time(wait)) for wait in waits)),
    )
    return (
        samples.filter(all_not_null("ts", "x"))
        .groupBy("station", to_time_slot("ts", MINUTE))
        .agg(F.count("*").alias("n"), late_counts.alias("late_counts"))
        .select("station", "n", F.explode("late_counts").alias("wait_seconds", "late"))
        .groupBy("station", "wait_seconds")
        .agg(
            F.sum("n").alias("n_samples"),
            F.sum("late").alias("late_samples"),
            F.count("*").alias("n_minutes"),
            F.count_if(F.col("late") > 0).alias("incomplete_minutes"),
            F.count_if(F.col("late") == F.col("n")).alias("missed_minutes"),
        )
    )


def compute_second_coverage(samples: DataFrame) -> DataFrame:
    """Count rows and distinct covered seconds per station, by day and by month (`grain`).

    Each minute's 60 seconds are encoded as a 64-bit mask. Like a sketch, the masks support partial
    aggregation before the shuffle, but they are smaller and give exact counts.
    """
    second = F.pmod(F.unix_seconds("ts"), 60).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), second))
    periods = F.create_map(
        F.lit("day"), to_utc_date("minute"), F.lit("month"), to_utc_month("minute")
    )
    return (
        samples.filter(all_not_null("ts", "x"))
        .groupBy("station", floor_timestamp("ts", MINUTE).alias("minute"))
        .agg(F.count("*").alias("n_rows"), F.bit_count(mask).alias("seconds"))
        .select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("station", "grain", "period_start")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("seconds").alias("covered_seconds"))
    )


def compute_residual_quantiles(
    samples: DataFrame,
    stations: DataFrame,
    models: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 2500,
) -> DataFrame:
    """Estimate monthly percentiles of the raw residual E, with relative rank error at most `1 / accuracy`."""
    estimates = F.percentile_approx(
        residual(), [percentile / 100 for percentile in percentiles], accuracy
    )
    value_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "values")
    return (
        join_models(
            samples.filter(all_not_null("ts", "x")),
            stations,
            materialize(models, "models"),
        )
        .groupBy("station", to_utc_month("ts").alias("month"))
        .agg(F.count("*").alias("n"), estimates.alias("values"))
        .select("*", F.explode(value_by_percentile).alias("percent", "value"))
        .select("station", "month", "percent", "n", "value")
    )


def compute_hourly_medians(
    samples: DataFrame, stations: DataFrame, accuracy: int = 500
) -> DataFrame:
    """Estimate median raw H per station, month and hour of day, with relative rank error at most `1 / accuracy`."""
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.dayofmonth(to_utc_date("ts"))
    )
    hourly_stats = (
        samples.filter(all_not_null("ts", "x"))
        .groupBy(
            "station",
            to_utc_month("ts").alias("month"),
            hour_of_day("ts").alias("hour"),
        )
        .agg(
            F.count("*").alias("n"),
            F.bit_count(F.bit_or(day_bit)).alias("n_days"),
            F.percentile_approx("x", 0.5, accuracy).alias("x"),
        )
    )
    return join_station_settings(hourly_stats, stations, "h0").select(
        "station",
        "month",
        "hour",
        "n",
        "n_days",
        (F.col("h0") + F.col("x")).alias("h_median"),
    )


def compare_instruments(
    samples: DataFrame,
    scalar_readings: DataFrame,
    stations: DataFrame,
    max_age_seconds: int = 60,
) -> DataFrame:
    """Compute hourly differences in total field between the vector samples and the scalar readings."""
    vector_totals = add_absolute_field(
        samples.filter(all_not_null("ts", "x", "z")), stations
    ).select(
        "station", "ts", total_field(F.col("h"), F.col("vertical")).alias("vector_f")
    )
    is_fresh = seconds_between("f_ts", "ts") <= max_age_seconds
    difference = F.when(is_fresh, F.col("vector_f") - F.col("f"))
    return (
        with_total_field(vector_totals, scalar_readings)
        .groupBy("station", floor_timestamp("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_samples"),
            F.count(difference).alias("n_matched"),
            F.avg(difference).alias("mean_diff"),
            F.max(F.abs(difference)).alias("max_abs_diff"),
        )
    )


def compare_with_storm_index(
    minutes: DataFrame, hourly_dst: DataFrame, min_minutes: int = 30
) -> DataFrame:
    """Compute bias, RMSE, correlation and slope of each station's hourly mean `dlat` against the published `dst`."""
    local, published = F.col("local"), F.col("dst")
    both_have_variance = (F.min(local) < F.max(local)) & (
        F.min(published) < F.max(published)
    )
    covariance = F.when(both_have_variance, F.covar_pop(local, published))
    stddev_product = F.stddev_pop(local) * F.stddev_pop(published)
    return (
        minutes.groupBy("station", floor_timestamp("ts", HOUR).alias("ts"))
        .agg(F.avg("dlat").alias("local"), F.count("dlat").alias("n"))
        .filter(F.col("n") >= min_minutes)
        .join(hourly_dst, "ts")
        .groupBy("station")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(local - published).alias("bias"),
            F.sqrt(F.avg((local - published) ** 2)).alias("rmse"),
            F.try_divide(covariance, stddev_product).alias("correlation"),
            F.try_divide(covariance, F.var_pop(published)).alias("slope"),
        )
    )
