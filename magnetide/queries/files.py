"""Queries on observatory files, typically restored from a file table to a folder before parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from magnetide.operators.linear_model import align_model_levels
from magnetide.operators.quiet_days import daily_activity, quiet_days
from magnetide.plans.ingest import field_from_baseline_files, fill_archive
from magnetide.scratch import new_folder
from magnetide.sources import baselines, iaga, models
from magnetide.sources.dataset import Dataset, DatasetSource
from magnetide.sources.files import restore_folder
from magnetide.sources.products import ProductCatalog


def _restore_file_table(
    spark: SparkSession, folder: DatasetSource, table: str
) -> DataFrame:
    files_df = Dataset.at(spark, folder)[table].drop("landed_at")
    return restore_folder(files_df, new_folder(spark, table))


def load_iaga_folder(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Parse the minute records in a folder of IAGA-2002 files into a typed DataFrame."""
    return iaga.parse_minute_files(_restore_file_table(spark, folder, "iaga_files"))


_IAGA_COMPONENTS_SQL = ", ".join(
    f"numbers[3 + list_position(letters, '{name.upper()}')] AS {name}"
    for name in iaga.COMPONENTS
)
LOAD_IAGA_FOLDER_SQL = rf"""
    WITH lines AS (
        SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_path, string_split(file_text, chr(10)) AS lines FROM iaga_files)
        WHERE lower(file_path) LIKE '%.min' AND file_path NOT LIKE '%/%'
    ), headers AS (
        SELECT file_path, min(line_no) AS header_no,
               regexp_extract_all(arg_min(line, line_no), '[^\s|]+') AS names
        FROM lines WHERE line LIKE 'DATE%' GROUP BY file_path
    ), split AS (
        SELECT *, regexp_extract_all(line, '\S+') AS fields
        FROM lines JOIN headers USING (file_path) WHERE line_no > header_no
    ), typed AS (
        SELECT *, [right(name, 1) FOR name IN names[4:]] AS letters,
               [if(isfinite(v), nullif(v, 99999), NULL)
                FOR v IN [try_cast(field AS DOUBLE) FOR field IN fields]] AS numbers,
               try_strptime(fields[1] || ' ' || fields[2], '%Y-%m-%d %H:%M:%S.%g') AS ts
        FROM split
    )
    SELECT file_path, line_no, names[4][:-2] AS station, ts::TIMESTAMPTZ AS ts,
           if(regexp_full_match(fields[3], '[+-]?\d+'), try_cast(fields[3] AS INT), NULL) AS doy,
           {_IAGA_COMPONENTS_SQL}
    FROM typed WHERE ts IS NOT NULL
"""
IAGA_MINUTES_SQL = f"""
    SELECT station, date_trunc('minute', ts) AS ts, avg(coalesce(h, sqrt(x * x + y * y))) AS h
    FROM ({LOAD_IAGA_FOLDER_SQL}) WHERE coalesce(h, x + y) IS NOT NULL GROUP BY ALL
"""


def iaga_quiet_days(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Select each month's quietest days directly from a folder of IAGA-2002 files."""
    minutes_df = iaga.horizontal_minutes(load_iaga_folder(spark, folder))
    quiet_days_df = quiet_days(daily_activity(minutes_df, iaga.MIN_MINUTES_PER_DAY))
    return quiet_days_df.select("station", "day", "rank", "n", "delta_h")


IAGA_QUIET_DAYS_SQL = f"""
    WITH steps AS (
        SELECT station, ts::DATE AS day,
               abs(h - lag(h) OVER (PARTITION BY station, ts::DATE ORDER BY ts)) AS step
        FROM ({IAGA_MINUTES_SQL})
    ), days AS (
        SELECT station, day, count(*) AS n, avg(step) AS delta_h
        FROM steps GROUP BY ALL HAVING n >= 600
    )
    SELECT station, day, row_number() OVER (
               PARTITION BY station, date_trunc('month', day) ORDER BY round(delta_h, 9), day
           ) AS rank, n, delta_h
    FROM days QUALIFY rank <= 5
"""


def iaga_archive_merge(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Backfill gaps in the minute archive from IAGA-2002 files and compare overlapping minutes."""
    dataset = Dataset.at(spark, folder)
    files_df = _restore_file_table(spark, folder, "iaga_files")
    return fill_archive(
        files_df,
        dataset["stations"],
        ProductCatalog.copy_of(dataset, "archive_minutes"),
    )


IAGA_ARCHIVE_MERGE_SQL = f"""
    WITH archived AS (
        SELECT station, date_trunc('minute', ts) AS ts, avg(h) AS h_archive
        FROM archive_minutes GROUP BY ALL
    )
    SELECT station, ts, h AS h_file, h_archive,
           if(h_archive IS NULL, 'inserted', 'present') AS action
    FROM ({IAGA_MINUTES_SQL}) JOIN stations USING (station) LEFT JOIN archived USING (station, ts)
    WHERE ts < cutover
"""


def read_baselines(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Parse all observed and daily records from the yearly baseline files."""
    return baselines.parse_baselines(
        _restore_file_table(spark, folder, "baseline_files")
    )


READ_BASELINES_SQL = r"""
    WITH lines AS (
        SELECT station, file_year, regexp_extract_all(unnest(lines), '\S+') AS fields,
               generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split(file_text, chr(10)) AS lines FROM baseline_files)
    ), placed AS (
        SELECT *, [try_cast(field AS DOUBLE) FOR field IN fields] AS v,
               count(*) FILTER (fields[1] LIKE '*%') OVER so_far AS section,
               count(*) FILTER (fields[1] LIKE 'Comments%') OVER so_far AS comments
        FROM lines WINDOW so_far AS (PARTITION BY station, file_year ORDER BY line_no)
    )
    SELECT station, file_year, line_no, section, v[1]::INT AS doy, nullif(v[2], 99999) AS h,
           nullif(v[3], 99999) AS d, nullif(v[4], 99999) AS z, nullif(v[5], 99999) AS f
    FROM placed
    WHERE comments = 0 AND regexp_full_match(fields[1], '[+-]?\d+')
      AND isfinite(v[2] + v[3] + v[4] + v[5])
"""


def baseline_mean(
    spark: SparkSession,
    folder: DatasetSource,
    first_doy: int = baselines.FIRST_DOY,
    last_doy: int = baselines.LAST_DOY,
) -> DataFrame:
    """Average each yearly file's H, D, Z and F baselines over a day-of-year range."""
    return baselines.baseline_means(
        _restore_file_table(spark, folder, "baseline_files"), first_doy, last_doy
    )


BASELINE_MEAN_SQL = f"""
    SELECT station, file_year, count(doy) AS n_rows, avg(h) AS h0, avg(d) AS d0_min, avg(z) AS z0,
           avg(f) AS f0, if(h0 + d0_min + z0 IS NULL, 'no_baseline', 'ok') AS status
    FROM baseline_files
    LEFT JOIN (FROM ({READ_BASELINES_SQL}) WHERE doy BETWEEN 310 AND 342) USING (station, file_year)
    GROUP BY station, file_year
"""


def baseline_to_field(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute absolute-field minute means using each station's latest valid baseline file."""
    dataset = Dataset.at(spark, folder)
    files_df = _restore_file_table(spark, folder, "baseline_files")
    return field_from_baseline_files(
        dataset["variometer"], files_df, ProductCatalog.copy_of(dataset)
    ).rows.select(
        "station", "ts", "file_year", "n", "h", "d_min", "vertical", "north", "east"
    )


BASELINE_TO_FIELD_SQL = f"""
    WITH adopted AS (
        FROM ({BASELINE_MEAN_SQL}) WHERE status = 'ok'
        QUALIFY file_year = max(file_year) OVER (PARTITION BY station)
    )
    SELECT station, date_trunc('minute', ts) AS ts, file_year, count(*) AS n, avg(h0 + x) AS h,
           avg(d0_min + y) AS d_min, avg(z0 + z) AS vertical,
           avg((h0 + x) * cos(radians((d0_min + y) / 60))) AS north,
           avg((h0 + x) * sin(radians((d0_min + y) / 60))) AS east
    FROM variometer JOIN adopted USING (station)
    WHERE ts IS NOT NULL AND x + y + z IS NOT NULL GROUP BY ALL
"""


def read_sq_models(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Read the full history of saved linear models across all file layouts."""
    return models.parse_models(_restore_file_table(spark, folder, "model_files")).drop(
        "quiet_days"
    )


MODEL_HISTORY_SQL = """
    WITH documents AS (
        SELECT *, if(json_valid(file_text), file_text, 'null')::JSON AS j FROM model_files
        WHERE starts_with(parse_filename(file_path), 'coef_SQ_poly1_') AND file_path LIKE '%.json'
    )
    SELECT file_path, station, json_type(j) = 'OBJECT' AS valid,
           try_cast(j->>'fecha_modelo' AS DATE) AS model_date,
           try_cast(j->>'ventana_start' AS DATE) AS window_start,
           try_cast(j->>'ventana_end' AS DATE) AS window_end, j->>'source' AS source,
           try_cast(j->>'$.coef.a0' AS DOUBLE) AS a0, try_cast(j->>'$.coef.a1' AS DOUBLE) AS a1,
           try_cast(j->'quiet_days' AS DATE[]) AS quiet_days, len(quiet_days) AS n_quiet,
           json_array_length(j->'daily_mean_H') AS n_daily_means,
           try_cast(j->>'timestamp_utc' AS TIMESTAMPTZ) AS written_at
    FROM documents
"""
READ_SQ_MODELS_SQL = f"SELECT * EXCLUDE (quiet_days) FROM ({MODEL_HISTORY_SQL})"


def latest_sq_model(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Load each station's latest linear model from its saved files."""
    return models.get_latest_models(
        _restore_file_table(spark, folder, "model_files")
    ).select(
        "station", "file_path", "model_date", "a0", "a1", "quiet_days", "has_model"
    )


LATEST_SQ_MODEL_SQL = f"""
    SELECT station, file_path, model_date, a0, a1, quiet_days, a0 + a1 IS NOT NULL AS has_model
    FROM ({MODEL_HISTORY_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY station ORDER BY parse_filename(file_path) DESC, file_path DESC) = 1
"""
CURRENT_MODELS_SQL = (
    f"SELECT station, a0, a1 FROM ({LATEST_SQ_MODEL_SQL}) WHERE has_model"
)


def level_continuity_chain(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Adjust each saved model's intercept for continuity with the station's previous model."""
    return align_model_levels(
        models.parse_models(Dataset.at(spark, folder)["model_files"])
    )


LEVEL_CONTINUITY_CHAIN_SQL = f"""
    WITH RECURSIVE usable AS (
        SELECT *, 60 * hour(written_at) + minute(written_at) AS m_ref,
               row_number() OVER (PARTITION BY station ORDER BY model_date, file_path) AS i
        FROM ({MODEL_HISTORY_SQL})
        WHERE a0 + a1 IS NOT NULL AND model_date IS NOT NULL AND written_at IS NOT NULL
    ), chain AS (
        SELECT *, a0 AS a0_chained FROM usable WHERE i = 1
        UNION ALL
        SELECT u.*, c.a0_chained + (c.a1 - u.a1) * u.m_ref
        FROM chain c JOIN usable u ON u.station = c.station AND u.i = c.i + 1
    )
    SELECT file_path, station, model_date, m_ref, a0_chained, a1, a0_chained - a0 AS shift
    FROM chain
"""
