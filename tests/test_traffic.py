"""Check that raw rows are either not shuffled or packed first, regardless of station count."""

from __future__ import annotations

import gzip
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from magnetide.operators import lookups
from magnetide.operators.closes import slice_days_by_window
from magnetide.operators.despiking import minute_parts
from magnetide.operators.packed import pack, aggregate_packed
from magnetide.operators.quiet_curves import _apply_daily_fit
from magnetide.operators.quiet_days import summarise_days
from magnetide.operators.samples import average_duplicates
from magnetide.queries import downloads
from magnetide.sources.products import ProductCatalog
from tests.compare import assert_frames_equal
from tests.made_up import CUTOVER, SECOND, to_spark_df, register
from tests.traffic import measure_shuffle

N_SAMPLES = 60_000


@pytest.fixture(scope="module")
def stations(spark):
    return to_spark_df(spark, "stations", register("AAA", "BBB", "CCC", "DDD"))


@pytest.fixture(scope="module")
def samples(spark):
    """1 Hz samples from two stations, interleaved in arrival order."""
    times = pd.date_range(CUTOVER, periods=N_SAMPLES // 2, freq="s").repeat(2)
    x = np.random.default_rng(1).normal(size=N_SAMPLES).round(1)
    codes = ["AAA", "BBB"] * (N_SAMPLES // 2)
    rows = {
        "station": codes,
        "ts": times,
        "x": x,
        "y": 1.0,
        "received_at": times + SECOND,
    }
    return to_spark_df(spark, "variometer", rows)


@pytest.mark.parametrize("bound", [0, 100])
def test_filter_to_cells_matches_join_above_and_below_broadcast_threshold(spark, bound):
    df = spark.range(-130, 130).selectExpr(
        "explode(array('AAA', 'BBB', NULL)) AS station", "id"
    )
    cell_rows = [("AAA", slot, "one") for slot in (-65, -64, -1, 0, 63, 64, None)]
    cell_rows += [("AAA", 63, "other"), ("BBB", 5, None), (None, 5, "one")]
    cells = spark.createDataFrame(cell_rows, "station string, slot bigint, tag string")
    with mock.patch.object(lookups, "MAX_BROADCAST_ROWS", bound):
        actual = lookups.filter_to_cells(df, cells, F.col("id"))
    assert_frames_equal(
        actual, df.join(cells.withColumnRenamed("slot", "id"), ["station", "id"])
    )
    assert (measure_shuffle(actual)["rows"] == 0) == (bound > 0)


def test_despiking_and_daily_summaries_have_low_shuffle_volume(samples):
    assert measure_shuffle(minute_parts(samples))["bytes"] < 3 * N_SAMPLES
    assert (
        measure_shuffle(summarise_days(samples.withColumnRenamed("x", "h")))["rows"]
        < 200
    )


def test_slice_days_by_window_does_not_shuffle(spark):
    days = spark.range(1).select(
        F.lit("AAA").alias("station"),
        F.lit(CUTOVER.date()).alias("day"),
        F.array_repeat(F.lit(1.0), 1440).alias("minutes"),
    )
    times = [CUTOVER + seconds * SECOND for seconds in (10_800, 10_800, 21_601)]
    actual = slice_days_by_window(
        days, to_spark_df(spark, "k_store", {"station": "AAA", "time_calc": times})
    )
    assert actual.select(F.size("minutes")).collect() == [(180,)]
    assert measure_shuffle(actual)["rows"] == 0


def test_aggregate_packed_limits_summaries_in_memory_per_task(spark):
    df = spark.range(1000).selectExpr("id", "timestamp_seconds(id) AS ts", "1.0D AS h")

    class TrackedSummary(dict):
        alive = 0

        def __del__(self):
            TrackedSummary.alive -= 1

    def summarise(micros, values):
        TrackedSummary.alive += 1
        return TrackedSummary(held=TrackedSummary.alive)

    summaries = aggregate_packed(
        pack(df, ["id"], "h").coalesce(1), summarise, "held int"
    )
    count, peak_in_memory = summaries.agg(F.count("*"), F.max("held")).first()
    assert count == 1000 and peak_in_memory <= 256


def test_saved_tables_are_compressed_with_zstd(spark, tmp_path):
    df = to_spark_df(
        spark, "archive_minutes", {"station": ["AAA"], "ts": CUTOVER, "h": 1.0}
    )
    ProductCatalog(spark, str(tmp_path))["archive_minutes"].replace(df)
    assert {path.suffixes[-2] for path in tmp_path.rglob("part-*.parquet")} == {".zstd"}


def test_daily_curves_are_fitted_in_bounded_batches(spark):
    days = spark.range(0, 1000, 1, 1).select(
        F.array_repeat(F.lit(1.0), 24).alias("anchors")
    )
    fitted_df = _apply_daily_fit(
        days, lambda batch: {"held": np.full(len(batch), len(batch))}, "held bigint"
    )
    assert tuple(fitted_df.agg(F.count("*"), F.max("held")).first()) == (1000, 128)


def test_average_duplicates_matches_group_by_with_low_shuffle_volume(spark, samples):
    edge_cases_df = spark.sql("""
        SELECT station, timestamp_micros(micros) AS ts, double(x), double(y), double(NULL) AS z
        FROM VALUES ('AAA', -1, 'NaN', '1'), ('AAA', -1, '2', NULL), (NULL, 0, 'Infinity', '-0.0'),
                    (NULL, 0, '1', '3'), (NULL, 1, NULL, NULL), ('AAA', NULL, '1', '1')
             AS t(station, micros, x, y)
        """)
    duplicates_df = samples.where("x > 1").withColumn("x", F.lit(0.5))
    df = edge_cases_df.union(
        samples.union(duplicates_df).select(*edge_cases_df.columns)
    )
    avg_exprs = (F.avg(name).alias(name) for name in "xyz")
    grouped = df.dropna(subset="ts").groupBy("station", "ts")
    expected = grouped.agg(F.count("*").alias("n"), *avg_exprs)
    actual = average_duplicates(df)
    assert actual.count() == N_SAMPLES + 3 and actual.exceptAll(expected).isEmpty()
    assert measure_shuffle(actual)["rows"] < N_SAMPLES / 100


def test_iaga_exports_are_compressed_on_disk(spark, samples, stations, tmp_path):
    readings = to_spark_df(
        spark, "scalar_readings", {"station": ["AAA"], "ts": CUTOVER, "f": 1.0}
    )
    tables = {"stations": stations, "variometer": samples, "scalar_readings": readings}
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    export_dir = tmp_path / "exports"
    with mock.patch.object(downloads, "new_folder", return_value=str(export_dir)):
        exported_rows = sorted(
            downloads.export_iaga_text(spark, str(tmp_path)).collect()
        )
    bytes_on_disk = sum(path.stat().st_size for path in export_dir.rglob("part-*"))
    assert len(exported_rows) == N_SAMPLES + 1 + 3 * 3
    assert bytes_on_disk < sum(len(row.line) for row in exported_rows) / 4

    line_numbers, lines = zip(
        *(row[2:] for row in exported_rows if row[:2] == ("AAA", "d"))
    )
    paths = sorted(export_dir.glob("variable=d/station=AAA/*.txt.gz"))
    files = [
        tuple(gzip.decompress(path.read_bytes()).decode().splitlines())
        for path in paths
    ]
    assert (
        line_numbers == tuple(range(1, N_SAMPLES // 2 + 4))
        and "AAA Observatory" in lines[1]
    )
    assert {file[:3] for file in files} == {lines[:3]}
    assert (
        [line for file in files for line in file[3:]]
        == list(lines[3:])
        == sorted(lines[3:])
    )
