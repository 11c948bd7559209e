"""Queries for minute series of H and the daily activity scores derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.operators import quiet_days as activity
from magnetide.operators.minutes import (
    MinuteSeries,
    densify_minutes,
    compute_minute_means,
    aggregate_raw_minutes,
)
from magnetide.operators.samples import resolve_h, join_station_settings
from magnetide.queries.samples import HAMPEL_TEST_SQL
from magnetide.sources.dataset import Dataset, DatasetSource


def resample_minutes(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Resample raw H to a dense minute series, with null H for minutes with too few samples."""
    dataset = Dataset.at(spark, folder)
    return densify_minutes(
        aggregate_raw_minutes(dataset["variometer"], dataset["stations"])
    )


RAW_MINUTES_SQL = """
    SELECT station, date_trunc('minute', ts) AS ts, count(*) AS n, avg(h0 + x) AS h
    FROM variometer JOIN stations USING (station)
    WHERE ts IS NOT NULL AND x IS NOT NULL GROUP BY ALL
"""
RESAMPLE_MINUTES_SQL = f"""
    WITH minutes AS ({RAW_MINUTES_SQL}), grid AS (
        SELECT station, unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS ts
        FROM minutes GROUP BY station
    )
    SELECT station, ts, coalesce(n, 0) AS n, if(n >= 20, h, NULL) AS h
    FROM grid LEFT JOIN minutes USING (station, ts)
"""


def resolve_archive_h(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return archive minute means of H, both as recorded and as current baseline plus delta."""
    dataset = Dataset.at(spark, folder)

    def resolve_minutes(layout: str, column: str) -> DataFrame:
        resolved_df = resolve_h(
            dataset["archive_minutes"].select("station", "ts", column),
            dataset["stations"],
        )
        minutes_df = join_station_settings(
            compute_minute_means(resolved_df, "h"), dataset["stations"]
        )
        return minutes_df.select(F.lit(layout).alias("layout"), "*")

    return resolve_minutes("absolute", "h").unionByName(resolve_minutes("delta", "x"))


RESOLVE_ARCHIVE_H_SQL = """
    SELECT layout, station, date_trunc('minute', ts) AS ts, count(*) AS n, avg(value) AS h
    FROM (
        SELECT station, ts, unnest(['absolute', 'delta']) AS layout, unnest([h, h0 + x]) AS value
        FROM archive_minutes JOIN stations USING (station)
    ) WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""


def stitch_minutes(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Combine the archive and subsequent despiked live samples into an H minute series per station."""
    return MinuteSeries.of(Dataset.at(spark, folder).readings()).stitched()


ARCHIVED_MINUTES_SQL = """
    SELECT station, date_trunc('minute', ts) AS ts, count(*) AS n, avg(h) AS h
    FROM archive_minutes JOIN stations USING (station)
    WHERE ts < cutover AND h IS NOT NULL GROUP BY ALL
"""
LIVE_SAMPLES_SQL = """
    (SELECT variometer.* FROM variometer JOIN stations USING (station) WHERE ts >= cutover)
"""
LIVE_MINUTES_SQL = f"""
    SELECT station, date_trunc('minute', ts) AS ts, count(*) AS n,
           count(*) FILTER (spike) AS n_spikes,
           if(count(*) >= 20, min(h0) + avg(if(spike, local_median, x)), NULL) AS h
    FROM ({HAMPEL_TEST_SQL.format(rows=LIVE_SAMPLES_SQL, series="station")})
    JOIN stations USING (station) GROUP BY ALL
"""
STITCH_MINUTES_SQL = f"""
    SELECT station, ts, 'archive' AS origin, n, h FROM ({ARCHIVED_MINUTES_SQL})
    UNION ALL
    SELECT station, ts, 'live', n, h FROM ({LIVE_MINUTES_SQL})
"""


def daily_activity(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute the magnetic activity score for each station day with sufficient coverage."""
    return activity.daily_activity(stitch_minutes(spark, folder))


DAILY_ACTIVITY_SQL = f"""
    SELECT station, ts::DATE AS day, count(*) AS n, avg(step) AS delta_h, avg(h) AS h_mean
    FROM (
        SELECT *, abs(h - lag(h) OVER (PARTITION BY station, ts::DATE ORDER BY ts)) AS step
        FROM ({STITCH_MINUTES_SQL}) WHERE h IS NOT NULL
    ) GROUP BY ALL HAVING count(*) >= 1200
"""


def quiet_days(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Select the five quietest days per station and month."""
    quiet_days_df = activity.quiet_days(daily_activity(spark, folder))
    return quiet_days_df.select("station", "day", "month", "rank", "n", "delta_h")


QUIET_DAYS_SQL = f"""
    SELECT station, day, date_trunc('month', day)::DATE AS month,
           row_number() OVER (PARTITION BY station, month ORDER BY round(delta_h, 9), day) AS rank,
           n, delta_h
    FROM ({DAILY_ACTIVITY_SQL}) QUALIFY rank <= 5
"""
