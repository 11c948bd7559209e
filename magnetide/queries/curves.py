"""Queries for each stage of building quiet curves, and for reading saved curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.operators import quiet_curves, quiet_days
from magnetide.operators.minutes import MinuteSeries
from magnetide.operators.quiet_days import STATION_DAY_KEYS
from magnetide.plans.curves import build_curves
from magnetide.queries.minutes import (
    DAILY_ACTIVITY_SQL,
    STITCH_MINUTES_SQL,
    stitch_minutes,
)
from magnetide.sources.dataset import Dataset, DatasetSource
from magnetide.sources.products import CURVE_TABLES, ProductCatalog


def _load_days_and_lookbacks(
    spark: SparkSession, folder: DatasetSource
) -> tuple[DataFrame, DataFrame]:
    series = MinuteSeries.of(Dataset.at(spark, folder).readings())
    days = quiet_days.filter_complete_days(series.days)
    return days, quiet_days.choose_lookback(
        days, quiet_days.explode_calendar_days(series.spans())
    )


def choose_lookback(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Find each station day's shortest lookback window with enough quiet days for a curve."""
    _, lookbacks = _load_days_and_lookbacks(spark, folder)
    return lookbacks.withColumn("quiet_days", F.sort_array("quiet_days"))


CHOOSE_LOOKBACK_SQL = f"""
    WITH targets AS (
        SELECT station,
               unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM ({STITCH_MINUTES_SQL}) GROUP BY station
    ), picked AS (
        SELECT t.station, t.day, k::INT AS months_used, a.day AS quiet_day
        FROM targets t, range(1, 7) lengths(k), ({DAILY_ACTIVITY_SQL}) a
        WHERE a.station = t.station AND a.day BETWEEN t.day - to_months(k::INT) AND t.day
        QUALIFY row_number() OVER (
            PARTITION BY t.station, t.day, k, date_trunc('month', a.day)
            ORDER BY round(delta_h, 9), a.day) <= 5
    ), shortest AS (
        SELECT station, day, months_used, list(quiet_day ORDER BY quiet_day) AS quiet_days,
               (day - to_months(months_used))::TIMESTAMPTZ AS sr_start,
               (day + 1)::TIMESTAMPTZ AS sr_end
        FROM picked GROUP BY station, day, months_used HAVING count(*) >= 3
        QUALIFY months_used = min(months_used) OVER (PARTITION BY station, day)
    )
    FROM targets LEFT JOIN shortest USING (station, day)
"""


def _compute_anchors(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    return quiet_curves.hourly_anchors(*_load_days_and_lookbacks(spark, folder))


def hourly_anchors(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute the 24 hourly anchors and the absolute level of each station day's quiet curve."""
    return (
        _compute_anchors(spark, folder)
        .select("*", F.posexplode_outer("anchors").alias("hour", "anchor"))
        .select(
            *STATION_DAY_KEYS,
            "hour",
            F.get("n_days", "hour").alias("n_days"),
            "anchor",
            "level",
        )
    )


# Linearly interpolates null `{value}`s in `{rows}`, partitioned by `{series}` and ordered by
# `{slot}`, into the `completed` column. Leading and trailing nulls take the nearest value.
FILLED_PROFILE_SQL = """
    SELECT *, coalesce({value}, lo.v + (hi.v - lo.v) * ({slot} - lo.i) / (hi.i - lo.i), lo.v, hi.v)
              AS completed
    FROM (
        SELECT *, max(point) OVER (PARTITION BY {series} ORDER BY {slot}) AS lo,
                  min(point) OVER (PARTITION BY {series} ORDER BY {slot} DESC) AS hi
        FROM (SELECT *, if({value} IS NULL, NULL, {{i: {slot}, v: {value}}}) AS point FROM {rows})
    )
"""
HOURLY_ANCHORS_SQL = f"""
    WITH levelled AS (
        SELECT station, ts::DATE AS quiet_day, hour(ts) AS hour, h,
               median(h) OVER (PARTITION BY station, ts::DATE) AS level
        FROM ({STITCH_MINUTES_SQL}) WHERE h IS NOT NULL
    ), members AS (
        FROM (SELECT station, day, unnest(quiet_days) AS quiet_day FROM ({CHOOSE_LOOKBACK_SQL}))
        JOIN (SELECT * EXCLUDE (h), median(h - level) AS value FROM levelled GROUP BY ALL)
        USING (station, quiet_day)
    ), grid AS (
        SELECT station, day, unnest(range(24)) AS hour, median(level) AS level
        FROM (SELECT DISTINCT station, day, quiet_day, level FROM members) GROUP BY station, day
    ), hours AS (
        SELECT station, day, hour, grid.level, count(value) AS n_days, median(value) AS value
        FROM grid LEFT JOIN members USING (station, day, hour) GROUP BY ALL
    )
    SELECT station, day, hour, n_days, completed AS anchor, level
    FROM (
        {FILLED_PROFILE_SQL.format(rows="hours", series="station, day", slot="hour", value="value")}
    )
"""


def fit_sr_polynomials(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Fit polynomials of degree 3 to 8 to each station day's anchors, in two bases."""
    return quiet_curves.polynomial_coefficients(_compute_anchors(spark, folder))


def rank_sr_models(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Rank each station day's 13 candidate curves by error and roughness."""
    return quiet_curves.rank_models(_compute_anchors(spark, folder))


def build_sr_curves(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Build and save each station day's quiet curve, and return its 1,440 points."""
    dataset = Dataset.at(spark, folder)
    return build_curves(
        dataset.readings(), ProductCatalog.copy_of(dataset, *CURVE_TABLES)
    ).select(
        *STATION_DAY_KEYS,
        F.posexplode("curve").alias("minute_of_day", "sr_h"),
        "model",
        F.col("sr_months_used").alias("months_used"),
        "quiet_days_used",
        "sr_start",
        "sr_end",
    )


def complete_profile(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Interpolate each saved curve to all 1,440 minutes of the day."""
    return quiet_curves.interpolate_curve_points(Dataset.at(spark, folder)["sr_curves"])


COMPLETE_PROFILE_SQL = f"""
    WITH grid AS (
        SELECT run_id, unnest(range(1440)) AS minute_of_day FROM sr_curves GROUP BY run_id
    ), points AS (
        SELECT run_id, minute_of_day AS m, sr_h
        FROM grid LEFT JOIN sr_curves USING (run_id, minute_of_day)
    )
    SELECT run_id, m AS minute_of_day, completed AS sr_h, point IS NULL AS filled
    FROM ({FILLED_PROFILE_SQL.format(rows="points", series="run_id", slot="m", value="sr_h")})
"""


def sr_curve_view(
    spark: SparkSession,
    folder: DatasetSource,
    run_id: int | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Return saved curves with their run metadata and HH:MM labels.

    Includes all runs unless filtered to one `run_id` or to each station's latest run.
    """
    dataset = Dataset.at(spark, folder)
    return quiet_curves.curve_view(
        dataset["sr_runs"], dataset["sr_curves"], run_id=run_id, latest_only=latest_only
    )


SR_CURVE_VIEW_SQL = """
    SELECT runs.*, minute_of_day,
           printf('%02d:%02d', minute_of_day // 60, minute_of_day % 60) AS label, sr_h
    FROM (
        SELECT * EXCLUDE (notes), row_number() OVER (
            PARTITION BY station ORDER BY run_time DESC, run_id DESC) = 1 AS is_latest
        FROM sr_runs
    ) runs LEFT JOIN sr_curves USING (run_id)
"""


def sr_residual(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Subtract each day's saved quiet curve from the cleaned minute series of H."""
    dataset = Dataset.at(spark, folder)
    minutes = stitch_minutes(spark, folder)
    return quiet_curves.subtract_saved_curves(
        minutes, dataset["sr_runs"], dataset["sr_curves"]
    )


CURRENT_RUNS_SQL = """
    SELECT station, run_time::DATE AS day, max(run_id) AS run_id, count(*) AS n_versions
    FROM sr_runs WHERE run_source = 'mixto' GROUP BY ALL
"""
SR_RESIDUAL_SQL = f"""
    SELECT station, ts, h, run_id, sr_h, h - sr_h AS rh
    FROM (
        SELECT *, ts::DATE AS day, 60 * hour(ts) + minute(ts) AS minute_of_day
        FROM ({STITCH_MINUTES_SQL})
    ) LEFT JOIN ({CURRENT_RUNS_SQL}) USING (station, day)
    LEFT JOIN ({COMPLETE_PROFILE_SQL}) USING (run_id, minute_of_day)
"""
