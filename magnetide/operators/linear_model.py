"""The linear quiet-day model `a0 + a1 * m`, where `m` is the minute of day, and its residual E."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from magnetide.functions.clock import (
    MINUTE,
    to_utc_date,
    floor_timestamp,
    start_of_day,
    minute_of_day,
    shift,
)
from magnetide.functions.geomagnetic import evaluate_linear_model
from magnetide.functions.values import all_not_null
from magnetide.operators.asof import asof_join
from magnetide.operators.minutes import aggregate_raw_minutes
from magnetide.operators.quiet_days import (
    STATION_DAY_KEYS,
    LookbackPolicy,
    choose_lookback,
    filter_complete_days,
)
from magnetide.operators.samples import join_station_settings
from magnetide.operators.seconds import REGRESSION_SUMS
from magnetide.scratch import materialize

FIT_WINDOW = LookbackPolicy(min_months=6, max_months=6, min_quiet_days=1)
SEARCH_DAYS = 15
CONTINUITY_MINUTE = 600
# Allowed lateness: how long after a minute ends the live jobs still accept its samples.
LIVE_WAIT = timedelta(seconds=2)


def find_last_complete_days(
    days: DataFrame, search_days: int = SEARCH_DAYS
) -> DataFrame:
    """Find the latest `complete_day`, and its `n`, before each possible refit date (`today`).

    Dates run from the day after a station's first day until its last day falls outside the search range.
    """
    calendar = days.groupBy("station").agg(
        F.explode(
            F.sequence(F.min("day"), F.date_add(F.max("day"), search_days + 1))
        ).alias("day")
    )
    station_window = Window.partitionBy("station").orderBy("day")
    complete_day = F.when(
        all_not_null("n"), F.struct(F.col("day").alias("complete_day"), "n")
    )
    return (
        calendar.join(filter_complete_days(days), STATION_DAY_KEYS, "left")
        .withColumn(
            "found",
            F.last(complete_day, True).over(
                station_window.rowsBetween(-search_days, -1)
            ),
        )
        .withColumn("position", F.row_number().over(station_window))
        .filter(F.col("position") > 1)
        .select("station", F.col("day").alias("today"), "found.*")
    )


def fit_linear_models(
    days: DataFrame, targets: DataFrame, policy: LookbackPolicy = FIT_WINDOW
) -> DataFrame:
    """Fit `a0` and `a1` by least squares on the quiet days in each target day's (`model_date`) lookback.

    `days` comes from `daily_seconds`. Its sums are sufficient statistics, so merging them is
    equivalent to fitting the underlying points. The coefficients are null if all the points share
    one minute of day.
    """
    complete_days = filter_complete_days(days)
    lookbacks = choose_lookback(complete_days, targets, policy).select(
        "station",
        F.col("day").alias("model_date"),
        to_utc_date("sr_start").alias("window_start"),
        "quiet_days",
    )
    n, sum_m, sum_mm, sum_x, sum_mx = (F.sum(name) for name in REGRESSION_SUMS)
    slope = F.when(
        F.min("first_m") < F.max("last_m"),
        F.try_divide(sum_mx - sum_m * sum_x / n, sum_mm - sum_m * sum_m / n),
    )
    return (
        lookbacks.withColumn("day", F.explode("quiet_days"))
        .join(complete_days, STATION_DAY_KEYS)
        .groupBy(*lookbacks.columns)
        .agg(
            n.alias("n_points"),
            (F.first("h0") + (sum_x - slope * sum_m) / n).alias("a0"),
            slope.alias("a1"),
        )
    )


def refit_models(
    days: DataFrame,
    stations: DataFrame,
    previous_models: DataFrame,
    *,
    today: date | None = None,
    target_day: date | None = None,
    continuity_minute: int = CONTINUITY_MINUTE,
) -> DataFrame:
    """Fit a new model per station from `days`. Stations without a fit get `status` "no_model" and nulls.

    The model date is `target_day` if given, otherwise the latest complete day in the `SEARCH_DAYS`
    before `today`, which defaults to the day after each station's data ends. `a0` is the fitted
    `a0_raw`, shifted so that the new line intersects the one in `previous_models` at
    `continuity_minute` and E stays continuous.
    """
    if target_day is not None:
        targets = days.select("station", F.lit(target_day).alias("day")).distinct()
    else:
        default_today = F.date_add(F.max("day").over(Window.partitionBy("station")), 1)
        age_days = F.datediff(default_today if today is None else F.lit(today), "day")
        recent_days = days.withColumn("age", age_days).filter(
            F.col("age").between(1, SEARCH_DAYS)
        )
        targets = (
            filter_complete_days(recent_days)
            .groupBy("station")
            .agg(F.max("day").alias("day"))
        )

    fits = (
        fit_linear_models(days, targets)
        .filter(all_not_null("a1"))
        .withColumnRenamed("a0", "a0_raw")
    )
    fits_with_means = (
        fits.join(days.select("station", "day", "h_mean"), "station")
        .filter(F.col("day").between(F.col("window_start"), F.col("model_date")))
        .groupBy(*fits.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "h_mean"))).alias("daily_means")
        )
    )
    anchors = previous_models.select(
        "station", (F.col("a0") + F.col("a1") * continuity_minute).alias("meet_at")
    )
    a0 = F.coalesce(F.col("meet_at") - F.col("a1") * continuity_minute, "a0_raw")
    models = (
        fits_with_means.join(anchors, "station", "left")
        .withColumn("a0", a0)
        .drop("meet_at")
    )
    status = F.when(all_not_null("a1"), "ok").otherwise("no_model")
    return (
        stations.select("station")
        .join(models, "station", "left")
        .withColumn("status", status)
    )


def align_model_levels(history: DataFrame) -> DataFrame:
    """Shift each saved model's intercept so it matches the previous model at the minute it was written."""
    station_window = Window.partitionBy("station").orderBy("model_date", "file_path")
    intercept_delta = (F.lag("a1").over(station_window) - F.col("a1")) * F.col("m_ref")
    return (
        history.filter(all_not_null("a0", "a1", "model_date", "written_at"))
        .withColumn("m_ref", minute_of_day("written_at"))
        .withColumn(
            "a0_chained", F.sum(F.coalesce(intercept_delta, "a0")).over(station_window)
        )
        .withColumn("shift", F.col("a0_chained") - F.col("a0"))
        .select(
            "file_path", "station", "model_date", "m_ref", "a0_chained", "a1", "shift"
        )
    )


def join_models(df: DataFrame, stations: DataFrame, models: DataFrame) -> DataFrame:
    """Add `h0`, `a0` and `a1`, keeping only rows of registered stations that have a model."""
    return join_station_settings(df, stations, "h0").join(models, "station")


def residual(x: Column | str = "x") -> Column:
    """Return the residual E for `x`, the deviation from `h0`, on a row of `join_models`.

    The model is constant within a minute, so a minute's mean deviation gives its mean residual.
    Samples can therefore be averaged before any join.
    """
    return (
        F.col("h0") + (F.col(x) if isinstance(x, str) else x) - evaluate_linear_model()
    )


def compute_point_in_time_residuals(
    samples: DataFrame, stations: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute minute residuals using the model in effect at the time: the latest from an earlier day."""
    model = F.struct("model_date", "a0", "a1")
    effective_models = (
        history.filter(all_not_null("a0", "a1", "model_date"))
        .groupBy("station", start_of_day(F.date_add("model_date", 1)).alias("ts"))
        .agg(F.max_by(model, "file_path").alias("model"))
        .select("station", "ts", "model.*")
    )
    minutes = aggregate_raw_minutes(samples, stations, min_samples=1).drop("n")
    joined = asof_join(
        materialize(minutes, "minutes"),
        materialize(effective_models, "models-in-force"),
    )
    return joined.select(
        "station",
        "ts",
        "h",
        "model_date",
        evaluate_linear_model().alias("i_model"),
        (F.col("h") - evaluate_linear_model()).alias("e_avg"),
    )


def is_on_time(wait: timedelta = LIVE_WAIT) -> Column:
    """Return whether a sample arrived before the live job finalised its minute."""
    return F.col("received_at") < shift(floor_timestamp("ts", MINUTE), MINUTE + wait)


def find_late_minutes(
    samples: DataFrame,
    stations: DataFrame,
    models: DataFrame,
    wait: timedelta = LIVE_WAIT,
) -> DataFrame:
    """Find minutes with late samples, with mean E over on-time samples (`e_live`) and all samples (`e_repaired`)."""
    on_time = is_on_time(wait)
    minutes = (
        samples.filter(all_not_null("ts", "x"))
        .groupBy("station", floor_timestamp("ts", MINUTE).alias("minute"))
        .agg(
            F.count_if(on_time).alias("n_timely"),
            F.count_if(~on_time).alias("n_late"),
            F.avg(F.when(on_time, F.col("x"))).alias("x_timely"),
            F.avg("x").alias("x"),
        )
        .withColumnRenamed("minute", "ts")
    )
    return join_models(minutes.filter(F.col("n_late") > 0), stations, models).select(
        "station",
        "ts",
        "n_timely",
        "n_late",
        residual("x_timely").alias("e_live"),
        residual().alias("e_repaired"),
    )
