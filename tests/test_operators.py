"""Tests for the parameters, edge cases and query plans of individual operators."""

from __future__ import annotations

from datetime import date
from functools import partial

import pandas as pd
import pytest

from magnetide.feeds import news, storm_index
from magnetide.operators import diagnostics
from magnetide.operators.closes import build_close_grid, find_pending_closes
from magnetide.operators.despiking import DespikeConfig
from magnetide.operators.k_index import get_recent_k
from magnetide.operators.minutes import (
    densify_minutes,
    aggregate_raw_minutes,
    get_station_spans,
)
from magnetide.operators.quiet_curves import CurveModels, curve_view
from magnetide.operators.quiet_days import LookbackPolicy, choose_lookback
from magnetide.operators.samples import Readings, resolve_h, validate_samples
from magnetide.queries import minutes as minute_queries
from magnetide.queries import samples as sample_queries
from magnetide.sources.dataset import Dataset
from tests.compare import to_pandas
from tests.made_up import CUTOVER, HOUR, SECOND, to_spark_df


@pytest.fixture(scope="module")
def data(spark, awkward) -> Dataset:
    return Dataset(spark, awkward)


def test_text_samples_are_coerced_or_rejected(spark):
    rows = [
        ("2026-01-01 00:00:00", "1.5", "NaN", "2"),
        ("2026-01-01 00:00:01", "1.5", "1", "2"),
        ("2026-01-01 00:00:02", "Infinity", "1", "2"),
        ("yesterday", None, "1", "2"),
    ]
    validated_df = validate_samples(spark.createDataFrame(rows, ["ts", "x", "y", "z"]))
    assert validated_df.select("x", "complete", "reason").collect() == [
        (1.5, False, None),
        (1.5, True, None),
        (None, False, "missing_x"),
        (None, False, "bad_time"),
    ]


def test_archive_schema_detection_is_case_insensitive(spark, data):
    archive = to_spark_df(
        spark, "archive_minutes", [{"station": "AAA", "ts": CUTOVER, "x": 2.0}]
    )
    uppercase_df = archive.toDF(*(name.upper() for name in archive.columns))
    assert resolve_h(uppercase_df, data["stations"]).first()["h"] is None
    assert resolve_h(uppercase_df.drop("H"), data["stations"]).first()["h"] == 27002
    with pytest.raises(ValueError, match="h or x"):
        resolve_h(uppercase_df.drop("H", "X"), data["stations"])


def test_minute_mean_requires_twenty_samples(spark, data):
    times = [CUTOVER + second * SECOND for second in (*range(19), *range(120, 140))]
    samples = to_spark_df(
        spark, "variometer", {"station": "BBB", "ts": times, "x": 1.0}
    )
    minutes = densify_minutes(aggregate_raw_minutes(samples, data["stations"])).orderBy(
        "ts"
    )
    assert minutes.select("n", "h").collect() == [(19, None), (0, None), (20, 27001)]


def test_lookback_clamps_to_month_end_and_breaks_ties_by_earliest_day(spark):
    dates = [
        date(2026, 2, 27),
        date(2026, 2, 28),
        *(date(2026, 3, day) for day in range(1, 8)),
    ]
    scores = [("AAA", day, 1 - 1e-12 * day.day) for day in dates]
    days = spark.createDataFrame(scores, "station string, day date, delta_h double")
    target = spark.createDataFrame(
        [("AAA", date(2026, 3, 31))], "station string, day date"
    )
    lookback = choose_lookback(days, target).first()
    assert (lookback["months_used"], lookback["quiet_days"]) == (1, dates[1:7])


def test_pending_closes_respect_range_step_and_force(data):
    stored_df = data["k_store"].where("station = 'AAA'")
    range_options = {
        "start": "2025-12-30 00:30",
        "end": "2025-12-31 00:00",
        "step_hours": 2,
    }
    find_pending = partial(
        find_pending_closes,
        get_station_spans(stored_df, "time_calc"),
        stored_df,
        **range_options,
    )
    all_closes, missing_closes = (
        set(to_pandas(find_pending(force=force))["time_calc"])
        for force in (True, False)
    )
    assert all_closes == set(pd.date_range("2025-12-30", "2025-12-31", freq="2h"))
    assert (
        missing_closes
        == all_closes - set(to_pandas(stored_df)["time_calc"])
        != all_closes
    )


def test_window_coverage_includes_minute_values_for_requested_closes(spark, data):
    times = pd.date_range(CUTOVER - 25 * HOUR, periods=100, freq="min")
    archive = to_spark_df(
        spark, "archive_minutes", {"station": "BBB", "ts": times, "h": range(100)}
    )
    close_times = [times[0] + 2 * HOUR, times[0] - HOUR]
    closes = to_spark_df(spark, "k_store", {"station": "BBB", "time_calc": close_times})
    readings = Readings(data["stations"], archive, data["variometer"])
    empty, covered = (
        diagnostics.compute_window_coverage(readings, closes)
        .orderBy("window_end")
        .collect()
    )
    assert (empty["n_valid"], empty["minutes"]) == (0, [None] * 180)
    assert covered["minutes"] == [None] * 59 + list(range(100)) + [None] * 21


def test_curve_view_selects_requested_or_latest_run(data):
    def get_run_ids(**filters) -> set[int]:
        return set(
            to_pandas(curve_view(data["sr_runs"], data["sr_curves"], **filters))[
                "run_id"
            ]
        )

    assert get_run_ids(run_id=2) == {2}
    assert get_run_ids(latest_only=True) == {5, 6}
    with pytest.raises(LookupError, match="not found"):
        get_run_ids(run_id=40)


def test_news_digest_policy_limit_and_sort_order_are_configurable(data):
    articles = news.parse_articles(data["feed_payloads"].where("payload_id = 0"))
    policy = news.ArticleFilterPolicy(
        relevant_terms=["solar", "aurora"], off_topic_terms=["flare"]
    )
    items = news.build_digest(articles, policy, items=3, newest_first=True).orderBy(
        "rank"
    )
    assert [item["title"] for item in items.collect()] == [
        "Aurora borealis",
        "Solar wind drives ring current",
    ]


def test_malformed_storm_index_lines_are_reported(data):
    rejected_df = storm_index.find_rejected_lines(
        data["feed_payloads"].where("payload_id = 7")
    )
    assert {row["line"] for row in rejected_df.collect()} == {
        "28 1 2 3 4",
        "29-105-110 1 2 3 4 5",
    }


@pytest.mark.parametrize(
    "call",
    [
        lambda data: DespikeConfig(mode="mean"),
        lambda data: DespikeConfig(half_width=0),
        lambda data: LookbackPolicy(min_months=7),
        lambda data: CurveModels(False, (), ()),
        lambda data: data["samples"],
        lambda data: data.scan("variometer", ["x"], "2026-01-02", "2026-01-01"),
        lambda data: get_recent_k(data["k_store"], 0),
        lambda data: build_close_grid(data["k_store"], 3, "2026-01-02", "2026-01-01"),
    ],
)
def test_invalid_arguments_are_rejected(data, call):
    with pytest.raises(ValueError):
        call(data)


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_scan_pushes_down_time_filter_and_prunes_columns(tiny, capsys):
    plan = explain_plan(
        tiny.scan("variometer", ["x"], "2026-01-01", "2026-01-02"), capsys
    )
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "ReadSchema: struct<ts:timestamp,x:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        sample_queries.hampel_filter,
        sample_queries.asof_scalar,
        minute_queries.quiet_days,
    ],
)
def test_sample_query_plans_avoid_single_partition_and_cross_joins(tiny, query, capsys):
    plan = explain_plan(query(tiny.spark, tiny.folder), capsys)
    for forbidden in (
        "SinglePartition",
        "Cartesian",
        "NestedLoop",
        "BatchEvalPython",
        "y:double",
    ):
        assert forbidden not in plan
