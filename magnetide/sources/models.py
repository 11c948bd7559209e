"""Read and serialize linear quiet-day models, stored as one JSON file per station and date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.functions.clock import as_utc, parse_date, parse_time
from magnetide.functions.values import (
    with_pushdown_barrier,
    parse_json,
    parse_number,
    all_not_null,
)
from magnetide.operators.ordering import top_n_per_key
from magnetide.operators.quiet_days import QUIET_DAYS_PER_MONTH
from magnetide.sources.files import file_name, read_folder

FILE_PREFIX = "coef_SQ_poly1_"
FILE_SUFFIX = ".json"

# Fields read from every file format. They are read as strings and converted individually, so that
# a malformed field does not affect the others.
MODEL_JSON_SCHEMA = """struct<
    fecha_modelo: string, ventana_start: string, ventana_end: string, source: string,
    quiet_days: string, coef: string, daily_mean_H: string, timestamp_utc: string
>"""


def read_model_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `file_path, station, file_text` from a folder with one subfolder per station."""
    station = F.substring_index("file_path", "/", 1)
    return read_folder(spark, folder).select(
        "file_path", station.alias("station"), "file_text"
    )


def _filter_model_files(files: DataFrame) -> DataFrame:
    return files.filter(
        file_name().startswith(FILE_PREFIX) & file_name().endswith(FILE_SUFFIX)
    )


def parse_models(files: DataFrame) -> DataFrame:
    """Parse each model file into a row.

    If a file is not a complete JSON object, `valid` is false and the parsed fields are null.
    """
    model = F.col("model")
    coefficients = F.from_json(model["coef"], "a0 string, a1 string")

    def parse_array(field: str) -> Column:
        return F.from_json(
            F.when(model[field].startswith("["), model[field]), "array<string>"
        )

    return (
        _filter_model_files(files)
        .select(
            "*",
            with_pushdown_barrier(
                model=parse_json(F.col("file_text"), MODEL_JSON_SCHEMA)
            ),
        )
        .select(
            "file_path",
            "station",
            model.isNotNull().alias("valid"),
            parse_date(model["fecha_modelo"]).alias("model_date"),
            parse_date(model["ventana_start"]).alias("window_start"),
            parse_date(model["ventana_end"]).alias("window_end"),
            model["source"].alias("source"),
            parse_number(coefficients["a0"]).alias("a0"),
            parse_number(coefficients["a1"]).alias("a1"),
            F.transform(parse_array("quiet_days"), parse_date).alias("quiet_days"),
            F.array_size(parse_array("quiet_days")).alias("n_quiet"),
            F.array_size(parse_array("daily_mean_H")).alias("n_daily_means"),
            parse_time(model["timestamp_utc"]).alias("written_at"),
        )
    )


def get_latest_models(files: DataFrame) -> DataFrame:
    """Parse only the latest model file per station, ordered by file name, and add `has_model`.

    If the latest file is malformed, the station has no model. Falling back to an older file would
    silently introduce a discontinuity in its residual.
    """
    order_by = [file_name().desc(), F.desc("file_path")]
    latest_files = top_n_per_key(_filter_model_files(files), ["station"], order_by, 1)
    return parse_models(latest_files).withColumn("has_model", all_not_null("a0", "a1"))


def get_current_models(files: DataFrame) -> DataFrame:
    """Return `station, a0, a1` for each station that has a model."""
    return get_latest_models(files).filter("has_model").select("station", "a0", "a1")


def model_path() -> Column:
    """Build the relative model file path from the `station` and `model_date` columns."""
    date_str = F.translate(F.col("model_date").cast("string"), "-", "")
    return F.concat("station", F.lit(f"/{FILE_PREFIX}"), date_str, F.lit(FILE_SUFFIX))


def render_models(models: DataFrame, written_at: datetime) -> DataFrame:
    """Serialize successful `refit_models` rows to JSON as `file_path, station, file_text`."""
    daily_means = F.transform(
        "daily_means",
        lambda mean: F.struct(
            mean["day"].alias("fecha"), mean["h_mean"].alias("H_mean")
        ),
    )
    fields = {
        "station": F.col("station"),
        "source": F.lit("mixed"),
        "table_minuto": F.lit("archive_minutes"),
        "table_lemi": F.lit("variometer"),
        "fecha_modelo": F.col("model_date"),
        "ventana_start": F.col("window_start"),
        "ventana_end": F.col("model_date"),
        "quiet_days_por_mes": F.lit(QUIET_DAYS_PER_MONTH),
        "quiet_days_total": F.size("quiet_days"),
        "quiet_days": F.col("quiet_days"),
        "coef": F.struct("a0", "a1"),
        "daily_mean_H": daily_means,
        "timestamp_utc": F.lit(f"{as_utc(written_at):%Y-%m-%dT%H:%M:%S.%fZ}"),
    }
    document = F.struct(*(value.alias(name) for name, value in fields.items()))
    return models.filter(F.col("status") == "ok").select(
        model_path().alias("file_path"),
        "station",
        F.to_json(document, {"pretty": "true"}).alias("file_text"),
    )
