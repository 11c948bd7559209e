"""Queries that train models on historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from magnetide.learning import refinement
from magnetide.learning.day_shapes import cluster_profiles
from magnetide.learning.forecast import forecast_ranges
from magnetide.learning.harmonic_curve import fit_harmonic_curves
from magnetide.learning.robust_line import fit_robust_lines
from magnetide.operators.k_index import calibrate_limits
from magnetide.operators.minutes import MinuteSeries
from magnetide.operators.quiet_days import (
    STATION_DAY_KEYS,
    filter_complete_days,
    explode_minutes,
    quiet_days,
)
from magnetide.sources.dataset import Dataset, DatasetSource


def _load_complete_days(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    return filter_complete_days(
        MinuteSeries.of(Dataset.at(spark, folder).readings()).days
    )


def refine_quiet_days(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Reselect each month's quiet days by their residual range about the curve until convergence."""
    stations_df = Dataset.at(spark, folder)["stations"]
    return refinement.refine_quiet_days(_load_complete_days(spark, folder), stations_df)


def robust_linear_sq(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Fit a linear quiet-day model per station that is robust to disturbed intervals."""
    days_df = _load_complete_days(spark, folder)
    return fit_robust_lines(
        explode_minutes(
            days_df.join(quiet_days(days_df), STATION_DAY_KEYS, "left_semi")
        )
    )


def learn_harmonic_quiet_curve(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Fit a four-harmonic quiet-day curve per station and evaluate it on the latest quiet day."""
    return fit_harmonic_curves(_load_complete_days(spark, folder))


def cluster_daily_profiles(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Group station days into four clusters by the shape of their daily variation."""
    return cluster_profiles(_load_complete_days(spark, folder))


def forecast_k(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Forecast range and K three hours ahead for the latest 20% of stored K intervals."""
    dataset = Dataset.at(spark, folder)
    return forecast_ranges(dataset["k_store"], dataset["stations"])


def learn_k_limits(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Calibrate each station's K limits so its normalized ranges match the network median."""
    dataset = Dataset.at(spark, folder)
    return calibrate_limits(dataset["k_store"], dataset["stations"])


LEARN_K_LIMITS_SQL = """
    WITH levels AS (
        SELECT station, time_calc, ln(range_h / k_limits[9]) AS level
        FROM k_store JOIN stations USING (station) WHERE range_h > 0
    ), network AS (
        SELECT time_calc, median(level) AS usual FROM levels GROUP BY ALL HAVING count(*) >= 3
    ), offsets AS (
        SELECT station, count(*) AS n_closes, avg(level - usual) AS "offset"
        FROM levels JOIN network USING (time_calc) GROUP BY ALL
    )
    SELECT offsets.*, k_limits[9] AS k9_old, k9_old * exp("offset") AS k9_new,
           [b * exp("offset") FOR b IN k_limits] AS limits_new
    FROM offsets JOIN stations USING (station)
"""
