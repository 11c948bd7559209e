"""Live view of each station's latest samples, built from the vector and scalar streams."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from magnetide.functions.clock import EPOCH
from magnetide.functions.values import all_not_null
from magnetide.operators.asof import readings_since, with_total_field
from magnetide.operators.ordering import get_latest_rows, top_n_per_key
from magnetide.operators.samples import (
    COMPONENTS,
    VIEW_LENGTH,
    build_matched_field_view,
    join_station_settings,
)
from magnetide.scratch import materialize
from magnetide.sources.store import TableLayout
from magnetide.streaming.job import LiveJob, split_once_caught_up

_KEY_COLUMNS = ("station", "ts")
_SAMPLE_SCHEMA = "station string, ts timestamp, x double, y double, z double"
_MATCHED_LAYOUT = TableLayout.whole(
    f"{_SAMPLE_SCHEMA}, f_ts timestamp, f double", _KEY_COLUMNS
)
_READINGS_LAYOUT = replace(
    TableLayout.daily("station string, ts timestamp, f double"), clustered=True
)
_VIEW_LAYOUT = TableLayout.whole(
    f"{_SAMPLE_SCHEMA}, h double, d_min double, d_deg double, i_model double, e_model double, f double",
    _KEY_COLUMNS,
)


def union_instrument_streams(
    vector_stream: DataFrame, scalar_stream: DataFrame
) -> DataFrame:
    """Union the vector and scalar streams so that a single checkpoint tracks both."""
    return vector_stream.unionByName(scalar_stream, allowMissingColumns=True)


class FieldViewJob(LiveJob):
    """Publishes the `build_field_view` output for each station's latest `n` samples.

    The input comes from `union_instrument_streams`, and rows may arrive arbitrarily late. The state
    holds the samples currently in the view, each with its matched scalar reading. Readings go to an
    append-only table, which is used to look up matches for samples entering the view.
    """

    def __init__(
        self, stations: DataFrame, models: DataFrame, folder: str, n: int = VIEW_LENGTH
    ) -> None:
        super().__init__(stations.sparkSession, folder)
        self.stations = stations
        self.models = models
        self.n = n
        self.samples = self.table("samples", _MATCHED_LAYOUT)
        self.readings = self.table("readings", _READINGS_LAYOUT)
        self.view = self.table("view", _VIEW_LAYOUT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.samples.has_batch(batch_id):
            df = join_station_settings(batch_df, self.stations)
            readings = materialize(
                df.filter(all_not_null("ts", "f")), "scalar-readings", self.spark
            )
            split_once_caught_up(readings, "received_at", self.readings)
            self.readings.append_batch(
                readings, batch_id, self.readings.partitions_of(readings)
            )
            valid_samples = df.filter(all_not_null("ts", *COMPONENTS)).select(
                *_KEY_COLUMNS, *COMPONENTS
            )
            latest = materialize(
                get_latest_rows(valid_samples, self.n, ties=COMPONENTS),
                "newest-samples",
            )
            self.samples.replace(self._matched(latest, readings), batch_id=batch_id)
        self.view.replace(
            build_matched_field_view(self.samples.read(), self.stations, self.models)
        )

    def _matched(self, new_samples: DataFrame, new_readings: DataFrame) -> DataFrame:
        prev_samples = self.samples.read()
        is_new = all_not_null("is_new")
        samples = new_samples.withColumn("is_new", F.lit(True))
        samples = samples.unionByName(
            prev_samples.drop("f_ts", "f"), allowMissingColumns=True
        )
        order_by = [F.desc(name) for name in ("ts", *COMPONENTS)]
        latest = materialize(
            top_n_per_key(samples, ["station"], order_by, self.n), "in-view"
        )
        bounds = latest.groupBy("station").agg(
            F.min("ts").alias("start"),
            F.min(F.when(is_new, F.col("ts"))).alias("first_new"),
        )
        bounds = materialize(bounds, "view-starts")
        prev_matches = prev_samples.select("station", F.col("f_ts").alias("ts"), "f")
        stored_readings = self._readings_for(
            bounds.filter(all_not_null("first_new")), prev_samples
        )
        candidates = prev_matches.union(
            new_readings.select(*prev_matches.columns)
        ).union(stored_readings)
        return with_total_field(
            latest.drop("is_new", "rank"), readings_since(candidates, bounds)
        )

    def _readings_for(self, bounds: DataFrame, prev_samples: DataFrame) -> DataFrame:
        """Load stored readings since the last already matched sample up to each `first_new`."""
        prev_ts = F.max(F.when(F.col("ts") <= F.col("first_new"), F.col("ts")))
        scan_starts = bounds.join(prev_samples, "station", "left").groupBy("station")
        scan_starts = scan_starts.agg(F.coalesce(prev_ts, F.lit(EPOCH)).alias("ts"))
        min_partition = min(self.readings.partitions_of(scan_starts), default=None)
        return (
            self.readings.read_from(min_partition)
            if min_partition
            else self.readings.read([])
        )

    def result(self) -> DataFrame:
        return self.view.read()
