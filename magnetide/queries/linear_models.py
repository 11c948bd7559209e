"""Queries that fit the linear quiet-day model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.operators.linear_model import fit_linear_models, find_last_complete_days
from magnetide.operators.quiet_days import filter_complete_days
from magnetide.operators.seconds import daily_seconds
from magnetide.plans.models import recompute_models
from magnetide.queries.files import CURRENT_MODELS_SQL
from magnetide.scratch import materialize
from magnetide.sources.dataset import Dataset, DatasetSource
from magnetide.sources.products import MODEL_TABLE, ProductCatalog


def stitch_seconds_daily(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute the daily count, mean and activity of archive and live H at one-second resolution."""
    days_df = daily_seconds(Dataset.at(spark, folder).readings())
    return days_df.select("station", "day", "n", "h_mean", "delta_h")


SECOND_POINTS_SQL = """
    WITH minutes AS (
        SELECT station, date_trunc('minute', ts) AS start, avg(h) AS h
        FROM archive_minutes JOIN stations USING (station) WHERE ts < cutover GROUP BY ALL
    ), held AS (
        SELECT *, if(start = max(start) OVER (PARTITION BY station), 1, 60) AS seconds FROM minutes
    )
    SELECT station, start::TIMESTAMP + to_seconds(unnest(range(seconds))) AS ts, h
    FROM held WHERE h IS NOT NULL
    UNION ALL
    SELECT station, ts::TIMESTAMP, min(h0) + avg(x)
    FROM variometer JOIN stations USING (station)
    WHERE ts >= cutover AND x IS NOT NULL GROUP BY station, ts
"""
STITCH_SECONDS_DAILY_SQL = f"""
    SELECT station, ts::DATE AS day, count(*) AS n, favg(h) AS h_mean, avg(step) AS delta_h
    FROM (
        SELECT *, abs(h - lag(h) OVER (PARTITION BY station, ts::DATE ORDER BY ts)) AS step
        FROM ({SECOND_POINTS_SQL})
    ) GROUP BY ALL
"""


def last_complete_day(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Find the latest day with enough data before each candidate refit date."""
    return find_last_complete_days(
        materialize(stitch_seconds_daily(spark, folder), "daily-seconds")
    )


LAST_COMPLETE_DAY_SQL = f"""
    WITH days AS ({STITCH_SECONDS_DAILY_SQL}), calendar AS (
        SELECT station,
               unnest(generate_series(min(day) + 1, max(day) + 16, INTERVAL 1 DAY))::DATE AS today
        FROM days GROUP BY station
    )
    SELECT c.station, today, max(day) AS complete_day, arg_max(n, day) AS n
    FROM calendar c LEFT JOIN days d
      ON d.station = c.station AND d.n >= 1200 AND day BETWEEN today - 15 AND today - 1
    GROUP BY ALL
"""


def fit_linear_sq(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Fit a linear model for each complete station day over a trailing six-month window."""
    days_df = materialize(
        daily_seconds(Dataset.at(spark, folder).readings()), "daily-seconds"
    )
    n_quiet = F.size("quiet_days").alias("n_quiet")
    return fit_linear_models(days_df, filter_complete_days(days_df)).select(
        "station", "model_date", "window_start", n_quiet, "n_points", "a0", "a1"
    )


LINEAR_FITS_SQL = f"""
    WITH days AS (FROM ({STITCH_SECONDS_DAILY_SQL}) WHERE n >= 1200), quiet AS (
        SELECT t.station, t.day AS model_date, (t.day - INTERVAL 6 MONTH)::DATE AS window_start,
               q.day, date_trunc('month', q.day) AS month, row_number() OVER (
                   PARTITION BY t.station, t.day, month ORDER BY round(q.delta_h, 9), q.day) AS rank
        FROM days t JOIN days q
          ON q.station = t.station AND q.day BETWEEN t.day - INTERVAL 6 MONTH AND t.day
        QUALIFY rank <= 5
    ), points AS (
        SELECT station, ts::DATE AS day, 60 * hour(ts) + minute(ts) AS m, h
        FROM ({SECOND_POINTS_SQL})
    )
    FROM (
        SELECT station, model_date, window_start, list(day ORDER BY month, rank) AS quiet_days
        FROM quiet GROUP BY ALL
    ) JOIN (
        SELECT station, model_date, count(*) AS n_points,
               if(min(m) < max(m), regr_intercept(h, m), NULL) AS a0,
               if(min(m) < max(m), regr_slope(h, m), NULL) AS a1
        FROM quiet JOIN points USING (station, day) GROUP BY ALL
    ) USING (station, model_date)
"""
FIT_LINEAR_SQ_SQL = f"""
    SELECT station, model_date, window_start, len(quiet_days) AS n_quiet, n_points, a0, a1
    FROM ({LINEAR_FITS_SQL})
"""


def recompute_sq(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Refit each station's linear model, align its level with the previous model and publish it."""
    dataset = Dataset.at(spark, folder)
    products = ProductCatalog.copy_of(dataset, MODEL_TABLE)
    return recompute_models(
        dataset.readings(), products, previous=dataset.models()
    ).select(
        "station",
        "status",
        "model_date",
        "window_start",
        "quiet_days",
        "a0_raw",
        "a0",
        "a1",
        F.array_size("daily_means").alias("n_daily_means"),
        "file_path",
    )


RECOMPUTE_SQ_SQL = f"""
    WITH days AS ({STITCH_SECONDS_DAILY_SQL}), targets AS (
        SELECT station, max(day) FILTER (n >= 1200) AS complete,
               if(complete >= max(day) + 1 - 15, complete, NULL) AS model_date
        FROM days GROUP BY station
    ), fits AS (
        SELECT f.*, (
            SELECT count(*) FROM days d
            WHERE d.station = f.station AND day BETWEEN window_start AND f.model_date
        ) AS n_daily_means
        FROM ({LINEAR_FITS_SQL}) f SEMI JOIN targets USING (station, model_date)
        WHERE a1 IS NOT NULL
    )
    SELECT station, if(f.a1 IS NULL, 'no_model', 'ok') AS status, f.model_date, window_start,
           quiet_days, f.a0 AS a0_raw, coalesce(m.a0 + (m.a1 - f.a1) * 600, f.a0) AS a0, f.a1,
           n_daily_means,
           station || strftime(f.model_date, '/coef_SQ_poly1_%Y%m%d.json') AS file_path
    FROM targets LEFT JOIN fits f USING (station) LEFT JOIN ({CURRENT_MODELS_SQL}) m USING (station)
"""
