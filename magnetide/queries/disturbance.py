"""Queries on the minute residual E and its decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from magnetide.operators import spectral
from magnetide.operators.linear_model import compute_point_in_time_residuals
from magnetide.operators.samples import VIEW_LENGTH
from magnetide.plans import disturbance
from magnetide.queries.files import CURRENT_MODELS_SQL, MODEL_HISTORY_SQL
from magnetide.queries.minutes import RAW_MINUTES_SQL
from magnetide.sources.dataset import Dataset, DatasetSource
from magnetide.sources.models import parse_models
from magnetide.sources.products import ProductCatalog

# Valid samples from registered stations that have a model, with their `minute` and residual `e`.
SAMPLE_RESIDUALS_SQL = f"""
    SELECT station, ts, cutover, date_trunc('minute', ts) AS minute,
           received_at < minute + INTERVAL 62 SECOND AS timely,
           h0 + x - (a0 + a1 * (60 * hour(ts) + minute(ts))) AS e
    FROM variometer JOIN stations USING (station) JOIN ({CURRENT_MODELS_SQL}) USING (station)
    WHERE ts IS NOT NULL AND x IS NOT NULL
"""


def _load_residual_inputs(
    dataset: Dataset,
) -> tuple[DataFrame, DataFrame, DataFrame, ProductCatalog]:
    catalog = ProductCatalog.copy_of(dataset, "disturbance_store")
    return dataset["variometer"], dataset["stations"], dataset.models(), catalog


def residual_backfill(
    spark: SparkSession,
    folder: DatasetSource,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Upsert minute residuals from raw samples into the disturbance table and return the table."""
    inputs = _load_residual_inputs(Dataset.at(spark, folder))
    return disturbance.backfill_residuals(*inputs, start, end).rows


RESIDUAL_BACKFILL_SQL = f"""
    SELECT station, ts, coalesce(e, e_avg) AS e_avg, sq, sc, dist, dlat,
           CASE WHEN e IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END
               AS action
    FROM (SELECT *, true AS was_stored FROM disturbance_store) FULL JOIN (
        SELECT station, minute AS ts, avg(e) AS e
        FROM ({SAMPLE_RESIDUALS_SQL}) WHERE ts >= cutover GROUP BY ALL
    ) USING (station, ts)
"""


def late_data_repair(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Find and repair the minutes that the live job missed or averaged without late samples."""
    return disturbance.repair_late_minutes(
        *_load_residual_inputs(Dataset.at(spark, folder))
    )


LATE_DATA_REPAIR_SQL = f"""
    SELECT station, minute AS ts, count(*) FILTER (timely) AS n_timely,
           count(*) FILTER (NOT timely) AS n_late, avg(e) FILTER (timely) AS e_live,
           avg(e) AS e_repaired
    FROM ({SAMPLE_RESIDUALS_SQL}) GROUP BY ALL HAVING n_late > 0
"""


def residual_by_model_in_force(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute point-in-time minute residuals using each day's effective model, not the latest."""
    dataset = Dataset.at(spark, folder)
    model_history = parse_models(dataset["model_files"])
    return compute_point_in_time_residuals(
        dataset["variometer"], dataset["stations"], model_history
    )


RESIDUAL_BY_MODEL_IN_FORCE_SQL = f"""
    WITH models AS (
        FROM ({MODEL_HISTORY_SQL}) WHERE a0 + a1 IS NOT NULL AND model_date IS NOT NULL
        QUALIFY file_path = max(file_path) OVER (PARTITION BY station, model_date)
    )
    SELECT v.station, ts, h, model_date, a0 + a1 * (60 * hour(ts) + minute(ts)) AS i_model,
           h - i_model AS e_avg
    FROM ({RAW_MINUTES_SQL}) v
    ASOF LEFT JOIN models m ON v.station = m.station AND ts::DATE > model_date
"""


def interpolate_gaps(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Interpolate short gaps in the stored residuals and count the minutes left unfilled."""
    return spectral.interpolate_gaps(
        Dataset.at(spark, folder)["disturbance_store"]
    ).drop("day")


INTERPOLATE_GAPS_SQL = """
    WITH known AS (
        SELECT station, ts, e_avg, lead(e_avg, 1, e_avg) OVER in_order AS next_e,
               coalesce(date_diff('minute', ts, lead(ts) OVER in_order), 1) AS width
        FROM disturbance_store WHERE e_avg IS NOT NULL
        WINDOW in_order AS (PARTITION BY station ORDER BY ts)
    )
    SELECT station, ts + to_minutes(i) AS ts, e_avg + (next_e - e_avg) * i / width AS e,
           i > 0 AS filled, if(i = 120, width - 121, 0) AS dropped_after
    FROM (SELECT *, unnest(range(least(width, 121))) AS i FROM known)
"""


def harmonic_band_power(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute the power of each station's residual in each frequency band."""
    return spectral.ResidualSeries.of(
        Dataset.at(spark, folder)["disturbance_store"]
    ).band_power()


def decompose_history(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Decompose each station's full history and return the updated disturbance table."""
    dataset = Dataset.at(spark, folder)
    catalog = ProductCatalog.copy_of(dataset, "disturbance_store")
    return disturbance.decompose_history(dataset["stations"], catalog).rows


def decompose_recent(
    spark: SparkSession,
    folder: DatasetSource,
    now: str | None = None,
    history: int = spectral.RECENT_MINUTES,
) -> DataFrame:
    """Refresh the latest and undecomposed minutes and return the updated disturbance table."""
    dataset = Dataset.at(spark, folder)
    catalog = ProductCatalog.copy_of(dataset, "disturbance_store")
    return disturbance.decompose_recent(
        dataset["stations"], catalog, now=now, history=history
    ).rows


def raw_to_disturbance(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Run the end-to-end pipeline from raw samples to the stored disturbance index."""
    return disturbance.raw_to_disturbance(
        *_load_residual_inputs(Dataset.at(spark, folder))
    )


def disturbance_series(
    spark: SparkSession, folder: DatasetSource, n: int = VIEW_LENGTH
) -> DataFrame:
    """Return each station's latest `n` disturbance minutes with its current linear model values."""
    dataset = Dataset.at(spark, folder)
    return spectral.disturbance_view(dataset["disturbance_store"], dataset.models(), n)


DISTURBANCE_SERIES_SQL = f"""
    SELECT station, ts, e_avg, a0 + a1 * (60 * hour(ts) + minute(ts)) AS i_model, sq AS sq_fft,
           sc, dist, dlat
    FROM disturbance_store LEFT JOIN ({CURRENT_MODELS_SQL}) USING (station)
    WHERE e_avg IS NOT NULL QUALIFY row_number() OVER (PARTITION BY station ORDER BY ts DESC) <= 300
"""
