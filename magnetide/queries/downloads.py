"""Queries for user-facing downloads: variable summaries, plot previews and text exports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from magnetide.operators.variables import preview, summarise_variables
from magnetide.queries.samples import ABSOLUTE_FIELD_SQL
from magnetide.scratch import run_concurrently, new_folder
from magnetide.sources import iaga
from magnetide.sources.dataset import Dataset, DatasetSource
from magnetide.sources.exports import (
    CSV,
    IAGA_GZIP,
    TextFormat,
    export_variable,
    read_exports,
)
from magnetide.sources.files import read_folder

VARIABLE_VALUES_SQL = f"""
    FROM (
        SELECT station, ts, unnest(['h', 'z', 'd', 'x', 'y', 'i']) AS variable,
               unnest([h, vertical, d_deg, north, east, inclination]) AS value
        FROM ({ABSOLUTE_FIELD_SQL})
        UNION ALL
        SELECT station, ts, unnest(['sq', 'e', 'dlat']), unnest([sq, e_avg, dlat])
        FROM disturbance_store
        UNION ALL SELECT station, ts, 'f', f FROM scalar_readings
        UNION ALL SELECT station, time_calc, 'k', k_est FROM k_store
    ) SEMI JOIN stations USING (station) WHERE ts IS NOT NULL
"""


def variable_summary(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute summary statistics for each of the eleven variables, per station and day."""
    return summarise_variables(Dataset.at(spark, folder))


VARIABLE_SUMMARY_SQL = f"""
    SELECT station, variable, ts::DATE AS day, count(*) AS n_rows, count(value) AS n_values,
           min(value) AS min_value, max(value) AS max_value, favg(value) AS mean_value
    FROM ({VARIABLE_VALUES_SQL}) GROUP BY ALL
"""


def preview_series(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Downsample each variable of each station to at most 800 points for plotting."""
    return preview(Dataset.at(spark, folder))


PREVIEW_SERIES_SQL = f"""
    WITH series AS (
        SELECT station, variable, ts, min(value) AS value FROM ({VARIABLE_VALUES_SQL}) GROUP BY ALL
    ), ranges AS (
        SELECT station, variable, date_trunc('day', min(ts)) AS first,
               date_trunc('day', max(ts)) + INTERVAL 86399 SECOND AS last
        FROM series GROUP BY ALL
    ), probes AS (
        SELECT *, unnest(generate_series(
            first, last, to_seconds(date_diff('second', first, last) // 800))) AS probe_ts
        FROM ranges
    )
    SELECT p.station, p.variable, probe_ts, ts, round(value, 4) AS value
    FROM probes p
    ASOF JOIN series s ON p.station = s.station AND p.variable = s.variable AND probe_ts <= ts
    WHERE ts <= last AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.station, p.variable ORDER BY probe_ts) <= 800
"""


def _export_and_read(
    spark: SparkSession,
    folder: DatasetSource,
    variables: Sequence[str],
    text_format: TextFormat,
) -> DataFrame:
    dataset = Dataset.at(spark, folder)
    output_dir = new_folder(spark, "exports")
    run_concurrently(
        spark,
        *(
            partial(export_variable, dataset, name, output_dir, text_format)
            for name in variables
        ),
    )
    return read_exports(spark, output_dir, text_format)


# Numbered export lines for `{variables}`: the list of `{header}` lines, followed by data lines
# delimited by `{separator}`.
EXPORT_LINES_SQL = rf"""
    WITH texts AS (
        SELECT station, variable, ts,
               replace(strftime(ts::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
               || '{{separator}}' || coalesce(if(
                   variable = 'k', value::BIGINT::TEXT,
                   regexp_replace(value::TEXT::DECIMAL(18, 4)::TEXT, '(\.\d+?)0*$', '\1')
               ), '99999') AS line
        FROM ({VARIABLE_VALUES_SQL}) WHERE variable IN {{variables}}
    )
    SELECT station, variable, generate_subscripts({{header}}, 1) AS line_no,
           unnest({{header}}) AS line
    FROM (SELECT DISTINCT station, variable FROM texts)
    UNION ALL
    SELECT station, variable,
           len({{header}}) + row_number() OVER (PARTITION BY station, variable ORDER BY ts, line),
           line
    FROM texts
"""


def export_csv(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Export H, the disturbance index and K as semicolon-separated files, and read them back."""
    return _export_and_read(spark, folder, ("h", "dlat", "k"), CSV)


EXPORT_CSV_SQL = EXPORT_LINES_SQL.format(
    variables="('h', 'dlat', 'k')", separator=";", header="['time;' || variable]"
)


def export_iaga_text(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Export declination and total field as gzipped IAGA-style text, and read them back."""
    return _export_and_read(spark, folder, ("d", "f"), IAGA_GZIP)


EXPORT_IAGA_TEXT_SQL = EXPORT_LINES_SQL.format(
    variables="('d', 'f')",
    separator="   ",
    header="""[
        printf('%-24s%-45s|', ' Format', 'IAGA-2002'),
        printf('%-24s%-45s|', ' Source of Data', station || ' Observatory'),
        printf('%-11s%-13s%-8s%s%20s|', 'DATE', 'TIME', 'DOY', upper(variable), '')
    ]""",
)


def publish_minute_files(
    spark: SparkSession,
    folder: DatasetSource,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Write both instruments' readings as daily IAGA-2002 minute files, and read them back."""
    dataset = Dataset.at(spark, folder)
    output_dir = new_folder(spark, "minute-files")
    tables = (dataset[name] for name in ("variometer", "scalar_readings", "stations"))
    iaga.publish_minute_files(*tables, output_dir, first_day, last_day)
    parsed_df = iaga.parse_minute_files(read_folder(spark, output_dir))
    return parsed_df.select("station", "ts", "doy", "x", "y", "z", "g")


PUBLISH_MINUTE_FILES_SQL = """
WITH vectors AS (
    SELECT station, date_trunc('minute', ts) AS ts, count(*) AS n,
           avg((h0 + x) * cos(radians((d0_min + y) / 60))) AS x,
           avg((h0 + x) * sin(radians((d0_min + y) / 60))) AS y, avg(z0 + z) AS z
    FROM variometer JOIN stations USING (station)
    WHERE ts IS NOT NULL AND x + y + z IS NOT NULL GROUP BY 1, 2
), scalars AS (
    SELECT station, date_trunc('minute', ts) AS ts, avg(f) AS f FROM scalar_readings GROUP BY 1, 2
), grid AS (
    SELECT station, unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS ts
    FROM (SELECT DISTINCT station, date_trunc('day', ts) AS day FROM vectors)
)
SELECT station, ts, dayofyear(ts)::INT AS doy, round(x, 2) AS x, round(y, 2) AS y,
       round(z, 2) AS z, round(sqrt(v.x * v.x + v.y * v.y + v.z * v.z) - f, 2) AS g
FROM grid LEFT JOIN (FROM vectors WHERE n >= 20) v USING (station, ts)
LEFT JOIN scalars USING (station, ts)
"""
