"""Tests for column expressions, with hand-computed expected results."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from magnetide.functions import clock, geomagnetic, values
from magnetide.functions.arrays import interpolate_profile, sorted_median


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, dtype: str, inputs: list) -> list:
        df = spark.createDataFrame(
            [(value,) for value in inputs], f"value {dtype}"
        ).coalesce(1)
        return [row[0] for row in df.select(expression(F.col("value"))).collect()]

    return evaluate_expression


def test_range_equal_to_limit_gets_higher_k_index(evaluate):
    limits = F.lit(geomagnetic.scale_k_limits(350))
    ranges = [0.0, 3.49, 3.5, 6.9999999, 349.9, 350.0, None]
    exact = evaluate(
        lambda r: geomagnetic.classify_k_index(r, limits), "double", ranges
    )
    rounded = evaluate(
        lambda r: geomagnetic.classify_k_index(r, limits, 6), "double", ranges
    )
    assert exact == [0, 0, 1, 1, 8, 9, None]
    assert rounded == [0, 0, 1, 2, 8, 9, None]


def test_inclination_is_zero_when_h_is_zero(evaluate):
    inclination_fn = partial(geomagnetic.inclination, vertical=F.lit(5.0))
    inclinations = evaluate(inclination_fn, "double", [0.0, 5.0, -5.0, None])
    assert inclinations == [0, 45, 135, None]


def test_format_decimal_avoids_scientific_notation(evaluate):
    cases = {
        0.0005: "0.0005",
        0.03125: "0.0313",
        -0.03125: "-0.0313",
        1.00005: "1.0001",
        -0.00004: "0.0",
        27000.0: "27000.0",
        -9.99996: "-10.0",
        12.05: "12.05",
        1e20: "100000000000000000000.0",
        1e40: f"1{'0' * 40}.0",
        None: None,
    }
    assert evaluate(values.format_decimal, "double", list(cases)) == list(
        cases.values()
    )


def test_parse_number_accepts_only_finite_decimals(evaluate):
    invalid_inputs = ["NaN", "inf", "1e999", "1d", "0x1p3", "****", "", None]
    parsed = evaluate(
        values.parse_number, "string", ["-.5", "+3.", "1e3", *invalid_inputs]
    )
    assert parsed == [-0.5, 3, 1000] + [None] * len(invalid_inputs)


def test_parse_json_accepts_only_complete_objects(evaluate):
    invalid_inputs = [
        '{"a": "1", "b": [',
        '{"a": "1"} junk',
        "{'a': '1'}",
        '[{"a": "1"}]',
        "7",
        "",
        None,
    ]
    parse = partial(values.parse_json, schema="struct<a: string>")
    parsed = evaluate(parse, "string", [' {"a": 1}\n', *invalid_inputs])
    assert parsed == [("1",)] + [None] * len(invalid_inputs)


def test_timestamps_are_parsed_and_formatted_in_utc(evaluate):
    cases = {
        "2026-03-08T02:30:00": "2026-03-08 02:30:00",
        "2026-01-01 00:00:00.25Z": "2026-01-01 00:00:00.250000",
        "2026-01-01T00:10:00+01:00": "2025-12-31 23:10:00",
        "1969-12-31T23:59:59.000001Z": "1969-12-31 23:59:59.000001",
        "2026-02-30T00:00:00Z": None,
        "2026": None,
    }
    formatted = evaluate(
        lambda text: clock.format_time(clock.parse_time(text)), "string", list(cases)
    )
    assert formatted == list(cases.values())


def test_days_and_minutes_are_floored_before_epoch(evaluate):
    def extract_date_and_minute(text):
        timestamp = clock.parse_time(text)
        return F.struct(clock.to_utc_date(timestamp), clock.minute_of_day(timestamp))

    assert evaluate(extract_date_and_minute, "string", ["1969-12-31T23:59:59.9"]) == [
        (date(1969, 12, 31), 1439)
    ]


def test_time_arguments_default_to_utc_and_reject_invalid_dates():
    assert clock.as_utc("2026-01-01T01:00+01:00") == clock.as_utc(date(2026, 1, 1))
    assert clock.floor_datetime("2026-01-01 03:59", clock.HOUR) == datetime(
        2026, 1, 1, 3, tzinfo=UTC
    )
    with pytest.raises(ValueError):
        clock.as_date("2026-02-30")


def test_median_of_even_length_array_averages_middle_values(evaluate):
    arrays = [[1.0, 2.0, 9.0], [1.0, 2.0, 4.0, 9.0], [], None]
    assert evaluate(sorted_median, "array<double>", arrays) == [2, 3, None, None]


def test_profile_interpolates_gaps_and_fills_edges_with_nearest_value(evaluate):
    points = [[(1, 1.0), (3, 3.0)], [(4, 7.0)], []]
    dtype = "array<struct<slot int, value double>>"
    filled = evaluate(partial(interpolate_profile, length=5), dtype, points)
    assert filled == [[1, 1, 2, 3, 3], [7] * 5, [None] * 5]
