"""Data quality queries for the instruments, raw data and derived products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from magnetide.feeds.storm_index import get_latest_hourly_dst
from magnetide.operators import diagnostics
from magnetide.operators.minutes import MinuteSeries, aggregate_despiked_minutes
from magnetide.operators.samples import join_station_settings
from magnetide.operators.spectral import ResidualSeries
from magnetide.queries.minutes import LIVE_MINUTES_SQL
from magnetide.queries.samples import TOTAL_FIELD_SQL
from magnetide.sources.dataset import Dataset, DatasetSource


def data_gaps(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Find gaps in each station's raw samples."""
    return diagnostics.find_data_gaps(Dataset.at(spark, folder)["variometer"])


DATA_GAPS_SQL = """
    SELECT station, ts AS last_before, lead(ts) OVER (PARTITION BY station ORDER BY ts)
           AS first_after, (epoch_us(first_after) - epoch_us(ts)) / 1e6 AS gap_seconds,
           date_diff('minute', ts, first_after) - 1 AS empty_minutes
    FROM variometer WHERE ts IS NOT NULL AND x IS NOT NULL QUALIFY gap_seconds > 60
"""


def spike_rates(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute despiking counts and rates per station and day, to detect failing sensors."""
    series = MinuteSeries.of(Dataset.at(spark, folder).readings())
    return diagnostics.compute_spike_rates(
        aggregate_despiked_minutes(series.parts, series.stations)
    )


SPIKE_RATES_SQL = f"""
    SELECT station, ts::DATE AS day, sum(n)::BIGINT AS n_samples,
           sum(n_spikes)::BIGINT AS n_spikes, sum(n_spikes) / sum(n) AS spike_share,
           count(*) FILTER (n_spikes > 0) AS minutes_affected,
           first(ts ORDER BY n_spikes DESC, ts) FILTER (n_spikes > 0) AS worst_minute
    FROM ({LIVE_MINUTES_SQL}) GROUP BY station, day
"""


def live_wait_losses(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Count late data per station and candidate wait, to tune the minute job's allowed lateness."""
    return diagnostics.count_late_data_by_wait(Dataset.at(spark, folder)["variometer"])


LIVE_WAIT_LOSSES_SQL = """
    SELECT station, wait_seconds, count(*) AS n_samples, count(*) FILTER (late) AS late_samples,
           count(DISTINCT minute) AS n_minutes,
           count(DISTINCT minute) FILTER (late) AS incomplete_minutes,
           n_minutes - count(DISTINCT minute) FILTER (NOT late) AS missed_minutes
    FROM (
        SELECT station, wait_seconds, date_trunc('minute', ts) AS minute,
               epoch(received_at - minute) >= 60 + wait_seconds AS late
        FROM variometer, unnest([2, 15, 60, 600, 3600, 86400]) waits(wait_seconds)
        WHERE ts IS NOT NULL AND x IS NOT NULL
    ) GROUP BY station, wait_seconds
"""


def approx_second_coverage(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Estimate the number of distinct seconds with data for each station, by day and by month."""
    return diagnostics.compute_second_coverage(Dataset.at(spark, folder)["variometer"])


APPROX_SECOND_COVERAGE_SQL = """
    SELECT station, grain, date_trunc(grain, ts)::DATE AS period_start, count(*) AS n_rows,
           count(DISTINCT date_trunc('second', ts)) AS covered_seconds
    FROM variometer, (VALUES ('day'), ('month')) grains(grain)
    WHERE ts IS NOT NULL AND x IS NOT NULL GROUP BY ALL
"""


def approx_residual_quantiles(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Estimate monthly quantiles of each station's raw residual, for alerts and plot ranges."""
    dataset = Dataset.at(spark, folder)
    return diagnostics.compute_residual_quantiles(
        dataset["variometer"], dataset["stations"], dataset.models()
    )


def approx_hourly_medians(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Estimate each station's daily variation per month from hourly medians of raw samples."""
    dataset = Dataset.at(spark, folder)
    return diagnostics.compute_hourly_medians(
        dataset["variometer"], dataset["stations"]
    )


def scalar_vector_check(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compare the total field from the scalar and vector instruments, per station and hour."""
    dataset = Dataset.at(spark, folder)
    return diagnostics.compare_instruments(
        dataset["variometer"], dataset["scalar_readings"], dataset["stations"]
    )


SCALAR_VECTOR_CHECK_SQL = f"""
    SELECT station, date_trunc('hour', ts) AS hour_start, count(*) AS n_samples,
           count(diff) AS n_matched, avg(diff) AS mean_diff, max(abs(diff)) AS max_abs_diff
    FROM (
        SELECT v.station, ts,
               if(f_ts >= ts - INTERVAL 60 SECOND, sqrt((h0 + x) ** 2 + (z0 + z) ** 2) - f, NULL)
               AS diff
        FROM (FROM variometer JOIN stations USING (station) WHERE ts IS NOT NULL) v
        ASOF LEFT JOIN ({TOTAL_FIELD_SQL}) s ON v.station = s.station AND ts >= f_ts
        WHERE x + z IS NOT NULL
    ) GROUP BY ALL
"""


def dlat_vs_dst(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Recompute each station's disturbance index and compare it with the published Dst index."""
    dataset = Dataset.at(spark, folder)
    stored_df = join_station_settings(dataset["disturbance_store"], dataset["stations"])
    decomposed_df = ResidualSeries.of(stored_df).decompose(dataset["stations"])
    minutes = decomposed_df.join(stored_df, ["station", "ts"], "left_semi")
    return diagnostics.compare_with_storm_index(
        minutes, get_latest_hourly_dst(dataset["feed_payloads"])
    )
