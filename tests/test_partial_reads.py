"""Check that jobs and views reading a subset of the data match the results of a full scan."""

from __future__ import annotations

import re
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from magnetide.functions import clock
from magnetide.operators import minutes, ordering
from magnetide.operators.periods import MAX_RANGES, TimeRanges
from magnetide.operators.samples import build_field_view, newest_samples
from magnetide.sources.dataset import Dataset
from tests.compare import to_pandas
from tests.made_up import CUTOVER, DAY, HOUR, to_spark_df, register, write_tables

LAST_DAY = CUTOVER + 3 * DAY


@pytest.fixture(scope="module")
def outage(spark, tmp_path_factory) -> Dataset:
    """Dataset where a spike four samples before a long outage determines the last day's quietness."""
    times = pd.date_range(
        CUTOVER - 2 * DAY, LAST_DAY + DAY, freq="3s", inclusive="left"
    )
    spike_index = len(times) - 4
    times = times.append(pd.date_range(LAST_DAY + 60 * HOUR, periods=100, freq="3s"))
    x = np.random.default_rng(5).normal(size=len(times)) * np.where(
        times < LAST_DAY, 1, 0.7
    )
    x[spike_index] = 90_000
    data_dir = tmp_path_factory.mktemp("outage")
    samples = {"station": "AAA", "ts": times + 9 * DAY, "x": x.round(2)}
    write_tables(data_dir, {"stations": register("AAA"), "variometer": samples})
    return Dataset(spark, str(data_dir))


def test_time_ranges_merge_only_across_shortest_gaps():
    assert TimeRanges.of_slots([9, 1, 2, 4], clock.DAY).ranges == (
        (1, 2),
        (4, 4),
        (9, 9),
    )
    slots = [n * n for n in range(100)]
    time_ranges = TimeRanges.of_slots(slots, clock.DAY)
    assert len(time_ranges.ranges) == MAX_RANGES and all(map(time_ranges.holds, slots))
    assert not time_ranges.holds(slots[-1] - 1)


def get_scanned_days(df) -> set[str]:
    """Return the dates in the query plan's partition filters."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )
    return set(
        re.findall(
            r"\d{4}-\d\d-\d\d", "".join(re.findall("PartitionFilters: .*", plan))
        )
    )


def test_newest_samples_skips_any_number_of_incomplete_samples(spark):
    complete_days = {"AAA": range(9), "BBB": (0, 1, 2, 8), "CCC": (4,), "DDD": ()}
    rows = [
        {
            "station": station,
            "ts": CUTOVER + day * DAY,
            "x": float(day),
            "y": y,
            "z": 0.0,
        }
        for station, days in complete_days.items()
        for day in range(9)
        for y in [0.0 if day in days else None]
    ]
    actual = (
        newest_samples(to_spark_df(spark, "variometer", rows), 2)
        .select("station", "x")
        .collect()
    )
    assert sorted(actual) == [
        ("AAA", 7),
        ("AAA", 8),
        ("BBB", 2),
        ("BBB", 8),
        ("CCC", 4),
    ]


def test_full_table_count_prunes_component_columns(tiny):
    with mock.patch.object(
        ordering, "materialize", wraps=ordering.materialize
    ) as materialize_spy:
        newest_samples(tiny["variometer"])
    count_plan = (
        materialize_spy.call_args_list[0]
        .args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"ReadSchema: (\S+)", count_plan) == [
        "struct<station:string,ts:timestamp>"
    ]
