"""Queries on the raw vector and scalar samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.functions.values import all_not_null
from magnetide.operators import despiking, samples
from magnetide.operators.asof import with_total_field
from magnetide.plans import ingest
from magnetide.queries.files import CURRENT_MODELS_SQL
from magnetide.scratch import new_folder
from magnetide.sources.dataset import Dataset, DatasetSource
from magnetide.sources.products import ProductCatalog


def scan_time_range(
    spark: SparkSession,
    folder: DatasetSource,
    start: str = "2026-01-01 00:00",
    end: str = "2026-01-01 03:00",
) -> DataFrame:
    """Read the H deltas in a time range, once with an inclusive end and once with an exclusive end."""
    closed_df, half_open_df = (
        Dataset.at(spark, folder)
        .scan(
            "variometer", ["station", "ts", "x"], start, end, closed=bounds == "closed"
        )
        .select(F.lit(bounds).alias("bounds"), "*")
        for bounds in ("closed", "half_open")
    )
    return closed_df.unionByName(half_open_df)


SCAN_TIME_RANGE_SQL = """
    SELECT bounds, station, ts, x
    FROM variometer, (VALUES ('closed'), ('half_open')) ways(bounds)
    WHERE ts BETWEEN '2026-01-01 00:00:00+00' AND '2026-01-01 03:00:00+00'
      AND (bounds = 'closed' OR ts < '2026-01-01 03:00:00+00')
"""


def clean_samples(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the samples that are valid for H and quarantine the rest with a rejection reason."""
    output_path = f"{new_folder(spark, 'validated')}/samples"
    return ingest.clean_samples(Dataset.at(spark, folder)["variometer"], output_path)


CLEAN_SAMPLES_SQL = """
    SELECT *, y IS NOT NULL AND z IS NOT NULL AS complete
    FROM variometer WHERE ts IS NOT NULL AND x IS NOT NULL
"""


def mean_duplicates(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Deduplicate samples by averaging those with the same station and timestamp."""
    return samples.average_duplicates(Dataset.at(spark, folder)["variometer"])


MEAN_DUPLICATES_SQL = """
    SELECT station, ts, count(*) AS n, avg(x) AS x, avg(y) AS y, avg(z) AS z
    FROM variometer WHERE ts IS NOT NULL GROUP BY ALL
"""


def absolute_field(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Convert each sample to absolute H, D, Z, north, east and inclination."""
    dataset = Dataset.at(spark, folder)
    field_df = samples.add_absolute_field(
        dataset["variometer"].filter(all_not_null("ts")), dataset["stations"]
    )
    return field_df.select("station", "ts", *samples.FIELD_COLUMNS)


ABSOLUTE_FIELD_SQL = """
    SELECT station, ts, h0 + x AS h, d0_min + y AS d_min, d_min / 60 AS d_deg, z0 + z AS vertical,
           h * cos(radians(d_deg)) AS north, h * sin(radians(d_deg)) AS east,
           if(h = 0, 0 * vertical, degrees(atan2(vertical, h))) AS inclination
    FROM variometer JOIN stations USING (station) WHERE ts IS NOT NULL
"""


def asof_scalar(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """As-of join each vector sample to the latest total-field reading at or before it."""
    dataset = Dataset.at(spark, folder)
    samples_df = (
        dataset["variometer"].filter(all_not_null("ts")).select("station", "ts", "x")
    )
    return with_total_field(samples_df, dataset["scalar_readings"])


TOTAL_FIELD_SQL = """
    SELECT station, ts AS f_ts, max(f) AS f
    FROM scalar_readings WHERE ts IS NOT NULL AND f IS NOT NULL GROUP BY ALL
"""
ASOF_SCALAR_SQL = f"""
    SELECT v.station, ts, x, f_ts, f
    FROM (FROM variometer WHERE ts IS NOT NULL) v
    ASOF LEFT JOIN ({TOTAL_FIELD_SQL}) s ON v.station = s.station AND ts >= f_ts
"""


def field_series(
    spark: SparkSession, folder: DatasetSource, n: int = samples.VIEW_LENGTH
) -> DataFrame:
    """Return absolute field, model residual and total field for each station's latest `n` samples."""
    dataset = Dataset.at(spark, folder)
    latest_df = samples.newest_samples(dataset["variometer"], n)
    return samples.build_field_view(
        latest_df, dataset["scalar_readings"], dataset["stations"], dataset.models()
    )


FIELD_SERIES_SQL = f"""
    WITH newest AS (
        SELECT station, ts, h0 + x AS h, d0_min + y AS d_min, z0 + z AS vertical
        FROM variometer JOIN stations USING (station)
        WHERE ts IS NOT NULL AND x + y + z IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station ORDER BY ts DESC, x DESC, y DESC, z DESC) <= 300
    )
    SELECT v.station, ts, h * cos(radians(d_min / 60)) AS x, h * sin(radians(d_min / 60)) AS y,
           vertical AS z, h, d_min, d_min / 60 AS d_deg,
           a0 + a1 * (60 * hour(ts) + minute(ts)) AS i_model, h - i_model AS e_model, f
    FROM newest v
    ASOF LEFT JOIN ({TOTAL_FIELD_SQL}) s ON v.station = s.station AND ts >= f_ts
    LEFT JOIN ({CURRENT_MODELS_SQL}) m ON v.station = m.station
"""


def hampel_filter(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Apply the Hampel filter to H deltas, returning the test results and filtered values."""
    return despiking.hampel_filter(Dataset.at(spark, folder)["variometer"]).drop(
        "spike"
    )


# Hampel test template over the `{rows}` with non-null `ts` and `x`, partitioned by `{series}`.
HAMPEL_TEST_SQL = """
    WITH numbered AS MATERIALIZED (
        SELECT {series}, ts, x, row_number() OVER (PARTITION BY {series} ORDER BY ts, x) AS seq
        FROM {rows} WHERE ts IS NOT NULL AND x IS NOT NULL
    ), framed AS (
        SELECT *, list(x) OVER (
            PARTITION BY {series} ORDER BY seq ROWS BETWEEN 9 PRECEDING AND 9 FOLLOWING) AS frame
        FROM numbered
    ), centred AS (
        SELECT *, if(len(frame) = 19, list_sort(frame)[10], NULL) AS local_median FROM framed
    ), spread AS (
        SELECT * EXCLUDE (frame),
               6::DOUBLE * 1.4826::DOUBLE
                   * nullif(list_sort([abs(v - local_median) FOR v IN frame])[10], 0) AS threshold
        FROM centred
    ), tested AS (
        SELECT *, coalesce(abs(x - local_median) > threshold, false) AS flagged FROM spread
    )
    SELECT *, flagged AND NOT lag(flagged, 1, false) OVER in_order
                      AND NOT lead(flagged, 1, false) OVER in_order AS spike
    FROM tested WINDOW in_order AS (PARTITION BY {series} ORDER BY seq)
"""
HAMPEL_FILTER_SQL = f"""
    SELECT station, seq, ts, x, local_median, threshold, flagged,
           if(flagged, local_median, x) AS x_filtered
    FROM ({HAMPEL_TEST_SQL.format(rows="variometer", series="station")})
"""


def despike(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Replace isolated spikes in H deltas with the local median (`x_median`) or null (`x_blanked`)."""
    dataset = Dataset.at(spark, folder)
    return ingest.despike_samples(
        dataset["variometer"], ProductCatalog.copy_of(dataset)
    ).rows.select(
        "station",
        "seq",
        "ts",
        "x",
        "spike",
        F.col("x_despiked").alias("x_median"),
        F.when(~F.col("spike"), F.col("x")).alias("x_blanked"),
    )


DESPIKE_SQL = f"""
    SELECT station, seq, ts, x, spike, if(spike, local_median, x) AS x_median,
           if(spike, NULL, x) AS x_blanked
    FROM ({HAMPEL_TEST_SQL.format(rows="variometer", series="station")})
"""
