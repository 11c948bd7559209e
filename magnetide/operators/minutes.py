"""Minute series of H: raw means, the despiked series across the cutover, and K windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.functions.clock import MINUTE, floor_timestamp, to_time_slot
from magnetide.functions.values import all_not_null
from magnetide.operators.closes import (
    CLOSE_KEYS,
    minutes_to_slices,
    slice_days_by_window,
    join_to_windows,
    window_start,
)
from magnetide.operators.despiking import DespikeConfig, is_spike, minute_parts
from magnetide.operators.ordering import CELL_WIDTH, build_time_grid
from magnetide.operators.quiet_days import summarise_days
from magnetide.operators.samples import Readings, join_station_settings
from magnetide.scratch import materialize

MIN_SAMPLES_PER_MINUTE = 20


def compute_minute_means(rows: DataFrame, value_col: str) -> DataFrame:
    """Return the count `n` and mean of non-null `value_col` per station and minute start."""
    return (
        rows.filter(all_not_null("ts", value_col))
        .groupBy("station", floor_timestamp("ts", MINUTE).alias("ts"))
        .agg(F.count("*").alias("n"), F.avg(value_col).alias(value_col))
    )


def aggregate_raw_minutes(
    samples: DataFrame, stations: DataFrame, min_samples: int = MIN_SAMPLES_PER_MINUTE
) -> DataFrame:
    """Aggregate samples to `station, ts, n, h` without despiking.

    `h` is null for minutes with fewer than `min_samples` samples.
    """
    h = F.when(F.col("n") >= min_samples, F.col("h0") + F.col("x"))
    means = join_station_settings(compute_minute_means(samples, "x"), stations, "h0")
    return means.select("station", "ts", "n", h.alias("h"))


def get_station_spans(rows: DataFrame, time_col: str = "ts") -> DataFrame:
    """Return each station's earliest and latest timestamp as `station, start, end`."""
    return rows.groupBy("station").agg(
        F.min(time_col).alias("start"), F.max(time_col).alias("end")
    )


def densify_minutes(minutes: DataFrame) -> DataFrame:
    """Add a row with `n` = 0 for every missing minute within each station's time span."""
    minutes = materialize(minutes, "minutes")
    grid = build_time_grid(get_station_spans(minutes), MINUTE)
    return grid.join(minutes, ["station", "ts"], "left").fillna(0, "n")


def aggregate_despiked_minutes(
    parts: DataFrame,
    stations: DataFrame,
    config: DespikeConfig = DespikeConfig(),
    keys: Sequence[str] = ("station",),
    within: tuple[Column, Column] | None = None,
    min_samples: int = MIN_SAMPLES_PER_MINUTE,
) -> DataFrame:
    """Aggregate the output of `minute_parts` to `keys, ts, n, n_spikes, h`.

    `h` is null for minutes with fewer than `min_samples` samples. If `within` is given, that range
    of minutes is despiked independently of the rest of the series.
    """
    spike_flag = F.lit(False) if config.mode == "off" else is_spike(within)
    is_included = ~spike_flag if config.mode == "blank" else F.lit(True)
    value = F.when(spike_flag, F.col("median")).otherwise(F.col("x_sum"))
    sums = parts.groupBy(*keys, "ts").agg(
        F.sum(F.when(is_included, F.col("n")).otherwise(0)).alias("n"),
        F.count_if(spike_flag).alias("n_spikes"),
        F.sum(F.when(is_included, value)).alias("x_sum"),
    )
    h = F.when(F.col("n") >= min_samples, F.col("h0") + F.try_divide("x_sum", "n"))
    return join_station_settings(sums, stations, "h0").select(
        *keys, "ts", "n", "n_spikes", h.alias("h")
    )


@dataclass(frozen=True)
class MinuteSeries:
    """Archive and live H at minute resolution, built in a single pass over the raw samples."""

    stations: DataFrame
    archive: DataFrame
    parts: DataFrame
    despiking: DespikeConfig

    @classmethod
    def of(
        cls,
        readings: Readings,
        despiking: DespikeConfig = DespikeConfig(),
        cells: DataFrame | None = None,
    ) -> MinuteSeries:
        """Build the series from `readings`.

        If `cells` is given, live samples in other cells are used only as context for despiking.
        """
        parts = minute_parts(readings.live(), despiking, counts=readings.live_counts)
        if cells is not None:
            parts = parts.withColumn("slot", to_time_slot("ts", CELL_WIDTH))
            parts = parts.join(cells, ["station", "slot"], "left_semi").drop("slot")
        archive = readings.archived().filter(all_not_null("h"))
        return cls(
            readings.register, archive, materialize(parts, "minute-parts"), despiking
        )

    @cached_property
    def days(self) -> DataFrame:
        """Daily summaries (`summarise_days`) of archive and live data, computed on first use."""
        live = aggregate_despiked_minutes(self.parts, self.stations, self.despiking)
        combined = self.archive.unionByName(live.select(*self.archive.columns))
        return materialize(summarise_days(combined), "day-summaries")

    def spans(self) -> DataFrame:
        """Return each station's earliest and latest timestamp."""
        day_bounds = self.days.select(
            "station", F.explode(F.array("start", "end")).alias("ts")
        )
        return get_station_spans(
            day_bounds.unionByName(self.parts.select("station", "ts"))
        )

    def stitched(self) -> DataFrame:
        """Union archive and live minutes as `station, ts, origin, n, h`.

        Live minutes are despiked over the whole series rather than per window.
        """
        minutes_by_origin = {
            "archive": compute_minute_means(self.archive, "h"),
            "live": aggregate_despiked_minutes(
                self.parts, self.stations, self.despiking
            ),
        }
        archived, live = (
            minutes.select("station", "ts", F.lit(origin).alias("origin"), "n", "h")
            for origin, minutes in minutes_by_origin.items()
        )
        return archived.unionByName(live)

    def window_minutes(self, closes: DataFrame) -> DataFrame:
        """Return each close's minutes as `station, time_calc, ts, n, h`, despiked per window."""
        archived = join_to_windows(compute_minute_means(self.archive, "h"), closes)
        return self._live_windows(closes, self.despiking.mode).unionByName(archived)

    def window_stretches(self, closes: DataFrame, mode: str) -> DataFrame:
        """Return each window's values under a despiking `mode`, as `minutes` arrays from `ts`.

        Archive minutes are identical in every window, so they are sliced from the daily summaries
        instead of being duplicated row by row.
        """
        live = minutes_to_slices(self._live_windows(closes, mode))
        days = join_station_settings(self.days, self.stations, "cutover")
        return live.unionByName(slice_days_by_window(days, closes, F.col("cutover")))

    def _live_windows(self, closes: DataFrame, mode: str) -> DataFrame:
        return aggregate_despiked_minutes(
            join_to_windows(self.parts, closes),
            self.stations,
            replace(self.despiking, mode=mode),
            keys=CLOSE_KEYS,
            within=(window_start("time_calc"), F.col("time_calc")),
        ).drop("n_spikes")
