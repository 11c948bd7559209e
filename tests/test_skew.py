"""Check that results are independent of partitioning, even when a third of rows are duplicates."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from magnetide.operators.despiking import DespikeConfig, hampel_filter, minute_parts
from magnetide.operators.minutes import aggregate_despiked_minutes
from magnetide.operators.ordering import partition_into_cells, get_latest_rows
from magnetide.operators.quiet_days import summarise_days
from tests import brute_force as slow
from tests.compare import assert_frames_equal, to_pandas
from tests.made_up import CUTOVER, DAY, HOUR, MINUTE, to_spark_df, register


@pytest.fixture(scope="module")
def lumpy() -> pd.DataFrame:
    """Skewed samples: a burst with repeated timestamps and duplicate rows, then a sparse tail."""
    rng = np.random.default_rng(3)
    times = [
        *pd.date_range(CUTOVER + 12 * MINUTE, periods=500, freq="900ms"),
        *[CUTOVER + 13 * MINUTE] * 150,
        *pd.date_range(CUTOVER + HOUR, periods=60, freq="5h"),
    ]
    x = np.round(rng.normal(size=len(times)) + 60 * (rng.random(len(times)) < 0.08), 2)
    pdf = pd.DataFrame({"station": "AAA", "ts": times, "x": x})
    return pd.concat([pdf, pdf.iloc[[250] * 350]]).sort_values(
        ["ts", "x"], ignore_index=True
    )


@pytest.fixture(scope="module")
def samples(spark, lumpy):
    return to_spark_df(spark, "variometer", lumpy.sample(frac=1, random_state=0))


@pytest.fixture(scope="module")
def stations(spark):
    return to_spark_df(spark, "stations", register("AAA"))


def test_cells_respect_max_rows_and_sort_order(samples, lumpy):
    cells = partition_into_cells(samples, ["station"], ["ts", "x"], max_rows=40)
    actual = to_pandas(cells.rows).sort_values(
        [*cells.id, "ts", "x"], ignore_index=True
    )
    sizes = actual.groupby(cells.id).size()
    assert sizes.max() <= 40
    assert actual[lumpy.columns].equals(lumpy)
    assert_frames_equal(cells.sizes, sizes.reset_index(name="n_rows"))


@pytest.mark.parametrize(("block_rows", "half_width"), [(7, 9), (64, 3)])
def test_hampel_window_spans_block_boundaries_and_gaps(
    samples, lumpy, block_rows, half_width
):
    expected = pd.concat(
        [lumpy, slow.hampel(lumpy["x"].to_numpy(), half_width, 4)], axis=1
    )
    expected.insert(1, "seq", lumpy.index + 1)
    assert expected["flagged"].sum() > expected["spike"].sum() > 0
    actual = hampel_filter(samples, DespikeConfig(half_width, 4), block_rows)
    assert_frames_equal(actual.drop("x_filtered"), expected, 0)


@pytest.mark.parametrize("mode", ["median", "blank", "off"])
def test_partial_minute_aggregates_merge_across_blocks(samples, stations, lumpy, mode):
    minutes = aggregate_despiked_minutes(
        minute_parts(samples, block_rows=25), stations, DespikeConfig(mode=mode)
    )
    expected = slow.clean_minutes(lumpy, 27000, mode).reset_index(name="h")
    assert_frames_equal(minutes.select("ts", "h"), expected)


@pytest.mark.parametrize("n", [1, 400, 5000])
def test_get_latest_rows_counts_duplicates_separately(samples, lumpy, n):
    assert_frames_equal(
        get_latest_rows(samples.select(*lumpy.columns), n, ties=["x"]), lumpy.tail(n), 0
    )


def test_skewed_day_is_summarised_from_minute_means(samples, lumpy):
    minute_means = lumpy.groupby(lumpy["ts"].dt.floor("min"))["x"].mean()
    expected = minute_means.groupby(minute_means.index.floor("D").rename("day")).agg(
        n="size", delta_h=lambda h: h.diff().abs().mean(), level="median", minutes=list
    )
    summary_columns = (
        "day",
        "n",
        "delta_h",
        "level",
        F.array_compact("minutes").alias("minutes"),
    )
    actual = summarise_days(samples.withColumnRenamed("x", "h")).select(
        *summary_columns
    )
    assert_frames_equal(actual, expected.reset_index())


@pytest.fixture(scope="module")
def tones() -> pd.DataFrame:
    n = np.arange(4320)
    angle = 2 * np.pi * n
    components = {
        "sq": 10 * np.cos(angle / 1440),
        "sc": 5.0,
        "dist": 3 * np.cos(angle / 90),
    }
    pdf = pd.DataFrame(
        {"station": "AAA", "ts": CUTOVER + 7 * HOUR + n * MINUTE, **components}
    )
    return pdf.assign(e_avg=pdf["sq"] + pdf["sc"] + pdf["dist"])
