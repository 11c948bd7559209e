"""The K index: the three-hour range of H relative to its quiet curve, on a scale from 0 to 9."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from magnetide.functions.clock import (
    HOUR,
    MINUTE,
    to_utc_date,
    format_time,
    minute_of_day,
    shift,
)
from magnetide.functions.geomagnetic import classify_k_index
from magnetide.functions.values import all_not_null
from magnetide.operators.closes import (
    CLOSE_KEYS,
    WINDOW_HOURS,
    WINDOW_MINUTES,
    window_start,
)
from magnetide.operators.ordering import top_n_per_key
from magnetide.operators.quiet_curves import PROVENANCE_COLUMNS, get_current_runs
from magnetide.operators.quiet_days import STATION_DAY_KEYS
from magnetide.operators.samples import join_station_settings

MIN_VALID_MINUTES = 120
RANGE_DECIMALS = 6
STORM_K = 5
FAILURE_STATUSES = ("no_sr", "empty_window")


def compute_k_index(
    closes: DataFrame,
    slices: DataFrame,
    curves: DataFrame,
    stations: DataFrame,
    min_valid_minutes: int = MIN_VALID_MINUTES,
) -> DataFrame:
    """Compute one row per close in the K table schema, with `status`, `model` and `stored_run_id`.

    `slices` holds each close's minute values and `curves` one quiet curve per station and day. The
    entire window uses the curve for the day of its close. The status is the first match among
    "no_sr", "empty_window", "warming_up" (too few valid minutes) and "ok". Only "ok" rows have a
    range and a K value.
    """
    day_column = {"day": to_utc_date("time_calc")}
    residual = F.col("h") - F.get("curve", F.col("first_minute") + F.col("later"))
    ranges = (
        slices.withColumns({**day_column, "first_minute": minute_of_day("ts")})
        .join(curves.select(*STATION_DAY_KEYS, "curve"), STATION_DAY_KEYS)
        .select("*", F.posexplode("minutes").alias("later", "h"))
        .groupBy(*CLOSE_KEYS)
        .agg(
            F.count(residual).alias("n_valid"),
            (F.max(residual) - F.min(residual)).alias("range"),
        )
    )
    curve_metadata = curves.withColumn("has_curve", all_not_null("curve")).drop("curve")
    status = (
        F.when(~F.col("has_curve").eqNullSafe(True), "no_sr")
        .when(F.col("n_valid").isNull(), "empty_window")
        .when(F.col("n_valid") < min_valid_minutes, "warming_up")
        .otherwise("ok")
    )
    is_ok = status == "ok"
    warmup_message = F.format_string(
        f"only %d of {WINDOW_MINUTES} minutes are valid", "n_valid"
    )
    range_h = F.when(is_ok, F.col("range"))
    return (
        join_station_settings(closes.withColumns(day_column), stations, "k_limits")
        .join(curve_metadata, STATION_DAY_KEYS, "left")
        .join(ranges, CLOSE_KEYS, "left")
        .select(
            *CLOSE_KEYS,
            status.alias("status"),
            F.when(status == "warming_up", warmup_message).alias("message"),
            window_start("time_calc").alias("window_start"),
            F.col("time_calc").alias("window_end"),
            range_h.alias("range_h"),
            F.lit(None).cast("double").alias("range_d"),
            range_h.alias("range_used"),
            F.when(is_ok, "H").alias("component_used"),
            classify_k_index(range_h, F.col("k_limits"), RANGE_DECIMALS).alias("k_est"),
            (~is_ok).cast("int").alias("qc_flag"),
            F.coalesce("n_valid", F.lit(0)).cast("int").alias("n_valid_h"),
            F.lit(None).cast("int").alias("n_valid_d"),
            "sr_start",
            shift("sr_end", -MINUTE).alias("sr_end"),
            "quiet_days_used",
            F.col("run_id").alias("sr_run_id"),
            "sr_months_used",
            "model",
            "stored_run_id",
        )
    )


def build_status_report(results: DataFrame, max_errors: int = 20) -> DataFrame:
    """Count each station's closes by status and list its earliest failures as messages."""
    status = F.col("status")
    is_failed = status.isin(*FAILURE_STATUSES)
    counts = results.groupBy("station").agg(
        F.count("*").alias("processed"),
        F.count_if(status == "ok").alias("saved"),
        F.count_if(status == "existing").alias("existing"),
        F.count_if(status == "warming_up").alias("warming_up"),
        F.count_if(is_failed).alias("failed"),
    )
    message = F.concat_ws(" ", format_time("time_calc"), status)
    errors = (
        top_n_per_key(results.filter(is_failed), ["station"], ["time_calc"], max_errors)
        .groupBy("station")
        .agg(F.sort_array(F.collect_list(message)).alias("first_errors"))
    )
    report = counts.join(errors, "station", "left")
    return report.withColumn("first_errors", F.coalesce("first_errors", F.array()))


def get_recent_k(k_table: DataFrame, n: int = 24) -> DataFrame:
    """Return each station's latest `n` K rows, with their `position` (oldest first) and an `is_latest` flag."""
    position = F.row_number().over(Window.partitionBy("station").orderBy("time_calc"))
    return top_n_per_key(k_table, ["station"], [F.desc("time_calc")], n).select(
        *CLOSE_KEYS,
        position.alias("position"),
        (F.col("rank") == 1).alias("is_latest"),
        *(name for name in k_table.columns if name not in CLOSE_KEYS),
    )


def flag_stale_curves(k_table: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each K row to its day's current curve run and flag rows computed from another run as `stale`."""
    is_stale = all_not_null("run_id") & ~F.col("sr_run_id").eqNullSafe(F.col("run_id"))
    return (
        k_table.select(*CLOSE_KEYS, "sr_run_id", to_utc_date("time_calc").alias("day"))
        .join(get_current_runs(runs), STATION_DAY_KEYS, "left")
        .fillna(0, "n_versions")
        .select(
            *CLOSE_KEYS,
            "run_id",
            "run_time",
            *PROVENANCE_COLUMNS,
            "n_versions",
            is_stale.alias("stale"),
        )
    )


def reclassify_k(k_table: DataFrame, stations: DataFrame) -> DataFrame:
    """Reclassify stored ranges using each station's current K limits."""
    k_new = classify_k_index(F.col("range_h"), F.col("k_limits"))
    return (
        join_station_settings(k_table, stations, "k_limits")
        .select(
            *CLOSE_KEYS,
            "range_h",
            F.col("k_est").alias("k_stored"),
            k_new.alias("k_new"),
        )
        .withColumn("changed", ~F.col("k_new").eqNullSafe(F.col("k_stored")))
    )


def aggregate_network_activity(k_table: DataFrame) -> DataFrame:
    """Aggregate K across stations per close. `top_station` has the highest K, with ties broken by name."""
    k = F.col("k_est")
    return (
        k_table.filter(all_not_null("k_est"))
        .groupBy("time_calc")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg(k).alias("k_mean"),
            F.median(k).alias("k_median"),
            F.max(k).alias("k_max"),
            F.count_if(k >= STORM_K).alias("n_storm"),
            F.min(F.struct(-k.cast("long"), "station"))["station"].alias("top_station"),
        )
    )


def find_storm_episodes(k_table: DataFrame, min_k: int = STORM_K) -> DataFrame:
    """Sessionize each station's closes with K >= `min_k` into episodes, splitting on gaps over one window."""
    close = F.col("time_calc")
    station_window = Window.partitionBy("station").orderBy(close)
    is_new_episode = F.lag(close).over(station_window) < shift(
        close, -WINDOW_HOURS * HOUR
    )
    return (
        k_table.filter(F.col("k_est") >= min_k)
        .withColumn("episode", F.count_if(is_new_episode).over(station_window))
        .groupBy("station", "episode")
        .agg(
            F.min(close).alias("first_close"),
            F.max(close).alias("last_close"),
            F.count("*").alias("n_closes"),
            F.max("k_est").alias("peak_k"),
            F.min(F.struct(-F.col("k_est"), close))["time_calc"].alias("peak_close"),
        )
        .drop("episode")
    )


def calibrate_limits(
    k_table: DataFrame, stations: DataFrame, min_stations: int = 3
) -> DataFrame:
    """Scale each station's K limits so that its ranges agree with the network's.

    Each range is normalised as the log of its ratio to the station's K9 limit. `offset` is the
    station's mean deviation from the median log ratio across stations at the same close.
    """
    k9 = F.element_at("k_limits", -1)
    close_partition = Window.partitionBy("time_calc")
    log_ratio = F.log(F.col("range_h") / k9)
    offsets = (
        join_station_settings(
            k_table.filter(F.col("range_h") > 0), stations, "k_limits"
        )
        .select(
            "station",
            (log_ratio - F.median(log_ratio).over(close_partition)).alias("deviation"),
            F.count("*").over(close_partition).alias("n_stations"),
        )
        .filter(F.col("n_stations") >= min_stations)
        .groupBy("station")
        .agg(F.count("*").alias("n_closes"), F.avg("deviation").alias("offset"))
    )
    scale_factor = F.exp("offset")
    return join_station_settings(offsets, stations, "k_limits").select(
        *offsets.columns,
        k9.alias("k9_old"),
        (k9 * scale_factor).alias("k9_new"),
        F.transform("k_limits", lambda limit: limit * scale_factor).alias("limits_new"),
    )
