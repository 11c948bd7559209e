"""End-to-end query tests on synthetic boundary cases, with hand-computed expected results."""

from __future__ import annotations

import json
from math import log

import pandas as pd
import pytest

from magnetide.queries import (
    diagnostics,
    disturbance,
    feeds,
    files,
    learning,
    linear_models,
)
from tests.compare import assert_frames_equal
from tests.made_up import CUTOVER, DAY, HOUR, MINUTE, SECOND, register, write_tables

MICROSECOND = pd.Timedelta(1, "us")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        write_tables(tmp_path, {"stations": register("AAA", "BBB", "CCC"), **tables})
        return query(spark, str(tmp_path))

    return run_query


def assert_columns_equal(actual_df, **expected_columns):
    assert_frames_equal(
        actual_df.select(*expected_columns), pd.DataFrame(expected_columns)
    )


def model(day: str, a0: float, a1: float, write_time: str = "00:00") -> dict:
    coef = {"a0": a0, "a1": a1}
    payload = {
        "fecha_modelo": day,
        "coef": coef,
        "timestamp_utc": f"{day}T{write_time}:00",
    }
    path = f"AAA/coef_SQ_poly1_{day.replace('-', '')}.json"
    return {"station": "AAA", "file_path": path, "file_text": json.dumps(payload)}


def make_payloads(feed: str, *bodies: str, **overrides) -> dict:
    defaults = {"feed": feed, "http_status": 200, "fetched_at": CUTOVER}
    return {"payload_id": range(len(bodies)), "body": bodies, **defaults, **overrides}


def test_sample_is_late_at_62_seconds_or_more(run):
    arrivals = [
        CUTOVER + 62 * SECOND - MICROSECOND,
        CUTOVER + 62 * SECOND,
        CUTOVER + 75 * SECOND,
    ]
    samples = {
        "station": "AAA",
        "ts": CUTOVER,
        "x": [1.0, 4.0, 7.0],
        "received_at": arrivals,
    }
    constant_models = [model("2025-12-31", 27000, 0)]
    repaired_df = run(
        disturbance.late_data_repair, variometer=samples, model_files=constant_models
    )
    assert_columns_equal(
        repaired_df, n_timely=[1], n_late=[2], e_live=[1], e_repaired=[4]
    )
    losses_df = run(diagnostics.live_wait_losses, variometer=samples).where(
        "wait_seconds <= 60"
    )
    assert_columns_equal(
        losses_df, wait_seconds=[2, 15, 60], late_samples=[2, 1, 0], missed_minutes=0
    )


def test_gap_must_exceed_60_seconds(run):
    times = [
        CUTOVER,
        CUTOVER + MINUTE,
        CUTOVER + 2 * MINUTE + MICROSECOND,
        CUTOVER + 5 * MINUTE,
    ]
    gaps_df = run(
        diagnostics.data_gaps, variometer={"station": "AAA", "ts": times, "x": 0.0}
    )
    assert_columns_equal(
        gaps_df,
        last_before=times[1:3],
        gap_seconds=[60.000001, 179.999999],
        empty_minutes=[0, 2],
    )


def test_last_complete_day_looks_back_15_days(run):
    # 21 forward-filled minutes give 1,201 points. The next day's 1,199 samples are one too few.
    minutes = {
        "station": "AAA",
        "ts": pd.date_range(CUTOVER - DAY, periods=21, freq="min"),
        "h": 1,
    }
    samples = {
        "station": "AAA",
        "ts": pd.date_range(CUTOVER, periods=1199, freq="s"),
        "x": 0,
    }
    result_df = run(
        linear_models.last_complete_day, archive_minutes=minutes, variometer=samples
    )
    assert_columns_equal(
        result_df, today=pd.date_range(CUTOVER, periods=17), n=[1201] * 15 + [None] * 2
    )


def test_linear_fit_recovers_known_coefficients_from_five_quietest_days(run):
    times = pd.date_range("2025-12-01", periods=6 * 1440, freq="min")
    storm = 50 * (times.day == 6) * (times.minute % 2)
    h = 26990 + 0.02 * (60 * times.hour + times.minute) + storm
    minutes = {"station": "AAA", "ts": times, "h": h}
    result_df = run(linear_models.fit_linear_sq, archive_minutes=minutes)
    assert_columns_equal(result_df, n_quiet=[1, 2, 3, 4, 5, 5], a0=26990, a1=0.02)


def test_chained_models_are_continuous_at_write_time(run):
    models = [
        model("2026-01-01", 100, 1),
        model("2026-01-02", 0, 3, "00:10"),
        model("2026-01-09", 7, 2, "01:00"),
    ]
    result_df = run(files.level_continuity_chain, model_files=models)
    assert_columns_equal(
        result_df, m_ref=[0, 10, 60], a0_chained=[100, 80, 140], shift=[0, 80, 133]
    )


def test_model_takes_effect_the_day_after_model_date(run):
    times = [CUTOVER - MICROSECOND, CUTOVER + 2 * MINUTE, CUTOVER + DAY]
    result_df = run(
        disturbance.residual_by_model_in_force,
        variometer={"station": "AAA", "ts": times, "x": 10.0},
        model_files=[model("2025-12-31", 27000, 1), model("2026-01-01", 27007, 1)],
    )
    assert_columns_equal(
        result_df, model_date=[None, CUTOVER - DAY, CUTOVER], e_avg=[None, 8, 3]
    )


def test_k_limits_scale_with_station_ratio_to_median(run):
    rows = [
        ("AAA", 0, 5),
        ("BBB", 0, 10),
        ("CCC", 0, 30),
        ("AAA", 3, 999),
        ("BBB", 3, 1),
    ]
    k_rows = [
        {"station": s, "time_calc": CUTOVER + h * HOUR, "range_h": r}
        for s, h, r in rows
    ]
    result_df = run(learning.learn_k_limits, k_store=k_rows)
    assert_columns_equal(
        result_df, n_closes=1, k9_new=[175, 350, 1050], offset=[log(0.5), 0, log(3)]
    )


def test_consecutive_outliers_are_not_spikes(run):
    x = [100 if i in (70, 90, 91) else i % 3 for i in range(120)]
    samples = {
        "station": "AAA",
        "ts": pd.date_range(CUTOVER, periods=120, freq="s"),
        "x": x,
    }
    result_df = run(diagnostics.spike_rates, variometer=samples)
    assert_columns_equal(
        result_df, n_spikes=[1], spike_share=1 / 120, worst_minute=CUTOVER + MINUTE
    )


def test_recent_dst_looks_back_exactly_72_hours(run):
    page = "\n".join(
        f"{day} {' '.join(str(-hour) for hour in range(24))} " for day in (28, 29)
    )
    payloads = make_payloads(
        "dst", page, page_month="2025-12-01", fetched_at=CUTOVER + 22 * HOUR
    )
    result_df = run(feeds.recent_dst, feed_payloads=payloads)
    assert_columns_equal(
        result_df,
        position=[1, 2],
        ts=[CUTOVER - 50 * HOUR, CUTOVER - 49 * HOUR],
        dst=[-22, -23],
    )


def test_fields_after_closing_brace_invalidate_model_file(run):
    text = '{"coef":{"a0":1,"a1":2}}, "timestamp_utc": "x"'
    result_df = run(
        files.read_sq_models,
        model_files=[model("2026-01-01", 0, 0) | {"file_text": text}],
    )
    assert result_df.select("valid", "a0", "a1").collect() == [(False, None, None)]


def test_parse_news_skips_strings_that_resemble_objects(run):
    body = json.dumps(
        {"articles": ["{removed}", '{"title": "x"}', {"title": '_"a\\'}, [{}]]}
    )
    result_df = run(feeds.parse_news, feed_payloads=make_payloads("news", body))
    assert result_df.select("position", "title").collect() == [(2, '_"a\\')]


def test_filter_news_requires_relevant_term_and_excludes_off_topic_terms(run):
    titles = ["Big Solar Flare", "Solar flare hits current", "Big flare", "A SUNSPOT"]
    articles = [
        {"title": title, "url": f"https://a.example/{title}"} for title in titles
    ]
    body = json.dumps({"articles": articles})
    result_df = run(feeds.filter_news, feed_payloads=make_payloads("news", body))
    assert_columns_equal(result_df, title=[titles[0], titles[3]])


def test_sightings_handle_duplicate_keys_and_distinguish_falsy_values_from_strings(run):
    body = """[
        {"id": 1, "id": 2, "properties": {"text": "old", "text": "new"}},
        {"properties": {"tweet_text": 0, "body": "0", "location_name": false, "place": "false"},
         "geometry": {"coordinates": ["10.5", 60]}},
        "{\\"properties\\": {\\"text\\": \\"quoted\\"}}",
        {"properties": {"tweet_text": "", "body": 12}, "geometry": {"coordinates": "[1, 2]"}}
    ]"""
    result_df = run(feeds.aurora_sightings, feed_payloads=make_payloads("aurora", body))
    assert sorted(
        result_df.select("position", "text", "location", "lon", "lat").collect()
    ) == [
        (0, "new", "Ubicación desconocida", None, None),
        (1, "0", "false", 10.5, 60),
        (2, "", "Ubicación desconocida", None, None),
        (3, "12", "Ubicación desconocida", None, None),
    ]
