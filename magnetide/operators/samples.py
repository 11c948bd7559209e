"""Raw vector samples: filtering, validation and conversion to the absolute field."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from magnetide.functions import geomagnetic
from magnetide.functions.clock import (
    EPOCH,
    MICROSECOND,
    MINUTE,
    TimeLike,
    as_utc,
    floor_timestamp,
    parse_time,
    validate_time_range,
    to_time_slot,
)
from magnetide.functions.values import null_if_non_finite, all_not_null
from magnetide.operators.asof import readings_near, readings_since, with_total_field
from magnetide.operators.lookups import prune_stations_for_join
from magnetide.operators.ordering import CELL_WIDTH, get_latest_complete_rows
from magnetide.operators.packed import pack, unpack_means
from magnetide.scratch import materialize

COMPONENTS = ("x", "y", "z")
FIELD_COLUMNS = ("h", "d_min", "d_deg", "vertical", "north", "east", "inclination")
VIEW_LENGTH = 300


def between(
    df: DataFrame,
    start: TimeLike | None,
    end: TimeLike | None,
    *,
    closed: bool = False,
    time_col: str = "ts",
) -> DataFrame:
    """Filter rows to `[start, end)`, or `[start, end]` if `closed`. None means unbounded.

    When filtering on `ts`, any `day` column is filtered too, to enable partition pruning.
    """
    validate_time_range(start, end)
    prune_by_day = time_col == "ts" and "day" in df.columns
    if start is not None:
        df = df.filter(F.col(time_col) >= as_utc(start))
        df = df.filter(F.col("day") >= as_utc(start).date()) if prune_by_day else df
    if end is not None:
        df = df.filter(
            F.col(time_col) <= as_utc(end) if closed else F.col(time_col) < as_utc(end)
        )
        df = df.filter(F.col("day") <= as_utc(end).date()) if prune_by_day else df
    return df


def get_time_bounds(df: DataFrame, time_col: str) -> tuple[datetime, datetime]:
    """Return the min and max of a time column, or the epoch for both if it has no values."""
    micros = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    min_ts, max_ts = (EPOCH + (value or 0) * MICROSECOND for value in micros)
    return min_ts, max_ts


def join_station_settings(
    df: DataFrame, stations: DataFrame, *setting_cols: str
) -> DataFrame:
    """Inner join with `stations`, dropping unregistered stations and adding `setting_cols`."""
    return df.join(stations.select("station", *setting_cols), "station")


def filter_from_cutover(
    df: DataFrame, stations: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Keep rows of registered stations at or after the cutover to the variometer."""
    with_cutover = join_station_settings(df, stations, "cutover")
    return with_cutover.filter(F.col(time_col) >= F.col("cutover")).drop("cutover")


def filter_before_cutover(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep rows of registered stations before the cutover, the period the archive covers."""
    with_cutover = join_station_settings(df, stations, "cutover")
    return with_cutover.filter(F.col("ts") < F.col("cutover")).drop("cutover")


@dataclass(frozen=True)
class Readings:
    """The two sources of H: the minute archive before each cutover and raw samples from then on.

    Readings selected from an inventory include precomputed counts to avoid recounting.
    """

    stations: DataFrame
    archive: DataFrame
    variometer: DataFrame
    archive_counts: DataFrame | None = None
    live_counts: DataFrame | None = None

    @cached_property
    def register(self) -> DataFrame:
        """The stations lookup table, pruned for joins with raw rows."""
        sources = (self.archive, self.archive_counts), (
            self.variometer,
            self.live_counts,
        )
        key_dfs = (
            (df if counts is None else counts).select("station")
            for df, counts in sources
        )
        return prune_stations_for_join(DataFrame.union(*key_dfs), self.stations)

    def archived(self) -> DataFrame:
        """Return `station, ts, h` for archive rows before the cutover; `h` may be null."""
        return filter_before_cutover(
            resolve_h(self.archive, self.register), self.register
        )

    def live(self) -> DataFrame:
        """Return `station, ts, x` for valid samples at or after the cutover."""
        valid_df = self.variometer.filter(all_not_null("ts", "x")).select(
            "station", "ts", "x"
        )
        return filter_from_cutover(valid_df, self.register)

    def between(self, start: TimeLike | None, end: TimeLike | None) -> Readings:
        filtered_dfs = (
            between(df, start, end) for df in (self.archive, self.variometer)
        )
        return Readings(self.stations, *filtered_dfs)

    def of_stations(self, keys_df: DataFrame) -> Readings:
        """Restrict the readings to the stations present in `keys_df`."""
        stations = self.stations.join(
            keys_df.select("station").distinct(), "station", "left_semi"
        )
        return Readings(
            materialize(stations, "stations"), self.archive, self.variometer
        )


def resolve_h(archive: DataFrame, stations: DataFrame) -> DataFrame:
    """Return `station, ts, h` from an archive of either absolute H or its baseline offset `x`.

    The source column is chosen from the schema, case-insensitively. A null `h` never falls
    back to `x`.
    """
    columns = {name.lower(): F.col(name) for name in archive.columns}
    source_col = next((name for name in ("h", "x") if name in columns), None)
    if source_col is None:
        raise ValueError(
            f"an archive needs a column h or x, but this has {archive.columns}"
        )
    df = archive.select(
        *(columns[name].alias(name) for name in ("station", "ts", source_col))
    )
    if source_col == "h":
        return df
    h = F.col("h0") + F.col("x")
    return join_station_settings(df, stations, "h0").select(
        "station", "ts", h.alias("h")
    )


def validate_samples(samples: DataFrame) -> DataFrame:
    """Cast the timestamp and components, and add the `reason` and `complete` columns.

    `reason` says why a row is invalid for computing H, and is null for valid rows.
    `complete` flags rows with all three components, which the field view requires.
    """
    ts = (
        parse_time(F.col("ts"))
        if dict(samples.dtypes)["ts"] == "string"
        else F.col("ts")
    )
    cast_cols = {
        name: null_if_non_finite(F.col(name).try_cast("double")) for name in COMPONENTS
    }
    reason = F.when(F.col("ts").isNull(), "bad_time").when(
        F.col("x").isNull(), "missing_x"
    )
    return samples.withColumns({"ts": ts, **cast_cols}).withColumns(
        {"complete": all_not_null(*COMPONENTS), "reason": reason}
    )


def average_duplicates(
    samples: DataFrame, value_cols: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Deduplicate by station and timestamp, returning the row count `n` and each value's mean.

    Timestamps are nearly unique, so partial sums are packed by cell for the shuffle instead of
    being shuffled row by row.
    """
    bucketed = samples.filter(all_not_null("ts")).withColumn(
        "slot", to_time_slot("ts", CELL_WIDTH)
    )
    packed = pack(bucketed, ["slot", "station"], *value_cols, summed=True)
    return unpack_means(packed, *value_cols).drop("slot")


def add_absolute_field(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `FIELD_COLUMNS` to the samples of stations with `h0`, `d0_min` and `z0` baselines.

    A derived column is null only where a raw component it depends on is null.
    """
    h = F.col("h0") + F.col("x")
    d_min = F.col("d0_min") + F.col("y")
    vertical = F.col("z0") + F.col("z")
    return join_station_settings(samples, baselines, "h0", "d0_min", "z0").select(
        *samples.columns,
        h.alias("h"),
        d_min.alias("d_min"),
        (d_min / 60).alias("d_deg"),
        vertical.alias("vertical"),
        geomagnetic.north_component(h, d_min / 60).alias("north"),
        geomagnetic.east_component(h, d_min / 60).alias("east"),
        geomagnetic.inclination(h, vertical).alias("inclination"),
    )


def aggregate_field_minutes(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    """Average the absolute field per station and minute, using samples with all components."""
    means = (
        F.avg(name).alias(name) for name in ("h", "d_min", "vertical", "north", "east")
    )
    return (
        add_absolute_field(samples.filter(all_not_null("ts", *COMPONENTS)), baselines)
        .groupBy("station", floor_timestamp("ts", MINUTE).alias("ts"))
        .agg(F.count("*").alias("n"), *means)
    )


def newest_samples(samples: DataFrame, n: int = VIEW_LENGTH) -> DataFrame:
    """Return each station's latest `n` samples that have all three components."""
    latest_df = get_latest_complete_rows(samples.drop("received_at"), n, COMPONENTS)
    return materialize(latest_df.select("station", "ts", *COMPONENTS), "newest-samples")


def build_field_view(
    samples: DataFrame,
    scalar_readings: DataFrame,
    stations: DataFrame,
    models: DataFrame,
) -> DataFrame:
    """As-of join the total field onto the samples, then apply `build_matched_field_view`."""
    bounds = F.min("ts").alias("start"), F.max("ts").alias("end")
    spans = materialize(
        join_station_settings(samples, stations).groupBy("station").agg(*bounds),
        "in-view",
    )
    readings = readings_since(readings_near(scalar_readings, spans), spans)
    return build_matched_field_view(
        with_total_field(samples, readings), stations, models
    )


def build_matched_field_view(
    samples: DataFrame, stations: DataFrame, models: DataFrame
) -> DataFrame:
    """Build the monitoring view of samples: absolute field, model residual and total field `f`.

    In the result, `x`, `y` and `z` are the geographic north, east and vertical components.
    """
    field_df = add_absolute_field(samples, stations)
    return field_df.join(models, "station", "left").select(
        "station",
        "ts",
        F.col("north").alias("x"),
        F.col("east").alias("y"),
        F.col("vertical").alias("z"),
        "h",
        "d_min",
        "d_deg",
        geomagnetic.evaluate_linear_model().alias("i_model"),
        (F.col("h") - geomagnetic.evaluate_linear_model()).alias("e_model"),
        "f",
    )
