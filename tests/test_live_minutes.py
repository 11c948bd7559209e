"""Tests for streaming jobs in steady state, with about a minute of samples per micro-batch."""

from __future__ import annotations
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from magnetide.sources.store import ParquetTable
from magnetide.streaming.field_view import FieldViewJob, union_instrument_streams
from tests.compare import to_pandas
from tests.made_up import CUTOVER, DAY, HOUR, SECOND, to_spark_df, register


@pytest.fixture(scope="module")
def stations(spark):
    return to_spark_df(spark, "stations", register("AAA", "BBB"))


@pytest.fixture(scope="module")
def flat(stations):
    return stations.selectExpr("station", "h0 AS a0", "0.0D AS a1")


def samples(spark, station: str, times, x=1.0):
    times = pd.DatetimeIndex(times)
    rows = {
        "station": station,
        "ts": times,
        "x": x,
        "y": 0,
        "z": 0,
        "received_at": times + SECOND,
    }
    return to_spark_df(spark, "variometer", rows)


def count_rows_read(action) -> int:
    """Return the total row count of the table partitions that `action` reads."""
    counts, original_read = [], ParquetTable.read

    def read_and_count(*args, **kwargs):
        counts.append(original_read(*args, **kwargs).count())
        return original_read(*args, **kwargs)

    with mock.patch.object(ParquetTable, "read", read_and_count):
        action()
    return sum(counts)


def test_scalar_readings_are_buffered_without_rewrites_while_vector_feed_lags(
    spark, stations, flat, tmp_path
):
    job = FieldViewJob(stations, flat, str(tmp_path), n=2)

    def process_batch(
        batch_id: int, sample_hours: list[float], reading_hours: list[int]
    ) -> None:
        vector_df = samples(
            spark, "AAA", [CUTOVER + hours * HOUR for hours in sample_hours]
        )
        times = [CUTOVER + hours * HOUR for hours in reading_hours]
        readings = {
            "station": "AAA",
            "ts": times,
            "f": reading_hours,
            "received_at": times,
        }
        scalar_df = to_spark_df(spark, "scalar_readings", readings)
        job.process(union_instrument_streams(vector_df, scalar_df), batch_id)

    process_batch(0, [0.5, 0.6], [0])
    process_batch(1, [], [1, 2, 3])
    versions_before = job.readings.versions()
    process_batch(2, [], [4])
    process_batch(3, [2.5], [])
    assert versions_before.items() < job.readings.versions().items()
    assert job.result().orderBy("ts").select("f").collect() == [(0,), (2,)]
