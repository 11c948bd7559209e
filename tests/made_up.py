"""Synthetic test data for a small station network, covering data quality edge cases.

AAA  four days of live samples after a two-day archive, with some arriving days late, so its
     quiet curves depend on live data and change once late data is included; cutover is mid-hour
BBB  a high-rate logger with sub-second timestamps, a stuck clock and duplicates; a long archive gap
CCC  archive data only, ending on a minute with a null value; the latest model file is corrupt
DDD  a few samples, one of them with a future timestamp
ZZZ  missing from the stations table
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from magnetide.functions.geomagnetic import scale_k_limits
from magnetide.sources.schemas import TABLE_SCHEMAS

CUTOVER = pd.Timestamp("2026-01-01")
SECOND, MINUTE, HOUR, DAY = (pd.Timedelta(1, unit) for unit in ("s", "min", "h", "D"))
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow_table(table_name: str, rows) -> pa.Table:
    """Convert rows to Arrow using the named table's schema, filling missing columns with nulls."""
    rows, columns = pd.DataFrame(rows), {}
    for name, dtype in (
        column.split() for column in TABLE_SCHEMAS[table_name].split(",")
    ):
        values = (
            rows[name] if name in rows else pd.Series([None] * len(rows), dtype=object)
        )
        if dtype in ("timestamp", "date"):
            values = pd.to_datetime(values, format="ISO8601").dt.floor("us")
        columns[name] = pa.array(values, from_pandas=True).cast(_ARROW_TYPES[dtype])
    return pa.table(columns)


def to_spark_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def register(*stations: str, **overrides) -> list[dict]:
    defaults = {"h0": 27000.0, "d0_min": -520.0, "z0": 14000.0, "mag_lat_deg": 20.0}
    defaults |= {"k_limits": scale_k_limits(350), "cutover": CUTOVER}
    return [{"station": station, **defaults, **overrides} for station in stations]


def _generate_variation(
    times: pd.DatetimeIndex, rng: np.random.Generator
) -> np.ndarray:
    """Generate a diurnal signal whose offset, disturbance amplitude and noise vary by day."""
    days = np.asarray((times - CUTOVER) / DAY)
    offset, activity, noise = rng.uniform(0.1, 1, (3, 400))[
        :, np.floor(days).astype(int)
    ]
    signal = (
        20 * np.cos(2 * np.pi * days)
        + 30 * offset
        + 12 * activity**2 * np.sin(61 * days)
    )
    return np.round(signal + noise * rng.normal(0, 0.3, len(days)), 2)


def _inject_nulls(
    pdf: pd.DataFrame, columns: str, fraction: float, rng: np.random.Generator
) -> None:
    for name in columns.split():
        pdf.loc[rng.random(len(pdf)) < fraction, name] = None


def _generate_samples(
    station: str, times: pd.DatetimeIndex, rng: np.random.Generator
) -> pd.DataFrame:
    x = _generate_variation(times, rng)
    spike_indices = np.flatnonzero(rng.random(len(x) - 1) < 0.01)
    x[np.append(spike_indices, spike_indices[::3] + 1)] += 150
    y, z = np.round(rng.normal(0, 1, (2, len(x))), 2)
    received_at = times + pd.to_timedelta(rng.integers(1, 6, len(x)), "s")
    pdf = pd.DataFrame(
        {"ts": times, "x": x, "y": y, "z": z, "received_at": received_at}
    )
    _inject_nulls(pdf, "ts x y z", 0.002, rng)
    return pdf.assign(station=station)


def _generate_variometer(rng: np.random.Generator) -> pd.DataFrame:
    times = pd.date_range(CUTOVER, CUTOVER + 3.3 * DAY, freq="2s")
    outage_mask = (times > CUTOVER + 2.5 * DAY) & (
        times < CUTOVER + 2.5 * DAY + 200 * MINUTE
    )
    regular_pdf = _generate_samples("AAA", times[~outage_mask], rng)
    hours = (regular_pdf["ts"] - CUTOVER) / HOUR
    # The first day has enough coverage only after its afternoon data arrives at 02:30 the next day.
    regular_pdf.loc[hours.between(12, 17), "received_at"] = CUTOVER + 26.5 * HOUR
    regular_pdf.loc[hours.between(30, 31.5), "received_at"] = CUTOVER + 75 * HOUR
    regular_pdf.loc[hours.between(47.99, 48.01), "received_at"] += 5 * HOUR
    late_mask = hours.between(3, 5) & (rng.random(len(regular_pdf)) < 0.1)
    regular_pdf.loc[late_mask, "received_at"] += 2 * DAY

    high_rate_times = pd.date_range(
        CUTOVER - MINUTE, CUTOVER + 130 * MINUTE, freq="750ms"
    )
    repeated_times = pd.DatetimeIndex([CUTOVER + 61 * MINUTE] * 500)
    high_rate_pdf = _generate_samples(
        "BBB", high_rate_times.append(repeated_times), rng
    )
    sparse_pdf = _generate_samples(
        "DDD", pd.date_range(CUTOVER, periods=7, freq="45s"), rng
    )
    sparse_pdf.loc[3, "ts"] = CUTOVER + 2 * DAY
    unregistered_pdf = _generate_samples(
        "ZZZ", pd.date_range(CUTOVER, periods=90, freq="s"), rng
    )
    frames = [
        regular_pdf,
        high_rate_pdf,
        high_rate_pdf.iloc[[4000] * 40],
        sparse_pdf,
        unregistered_pdf,
    ]
    return pd.concat(frames).sample(frac=1, random_state=1)


def _generate_archive(rng: np.random.Generator) -> pd.DataFrame:
    def generate_minutes(
        station: str, first_day: float, last_day: float
    ) -> pd.DataFrame:
        times = pd.date_range(
            CUTOVER + first_day * DAY, CUTOVER + last_day * DAY, freq="min"
        )
        x = _generate_variation(times, rng)
        return pd.DataFrame(
            {"station": station, "ts": times, "x": x, "y": 0.5, "h": 27001 + x}
        )

    stale_pdf = generate_minutes("CCC", -40, -24)
    stale_pdf.loc[stale_pdf["ts"].dt.hour.isin([0, 7, 8]), "h"] = None
    frames = [
        generate_minutes("AAA", -2, 0.125),
        generate_minutes("BBB", -95, -91),
        generate_minutes("BBB", -1.25, 0),
        stale_pdf,
    ]
    pdf = pd.concat([*frames, generate_minutes("ZZZ", -0.125, 0)], ignore_index=True)
    _inject_nulls(pdf, "ts x h", 0.003, rng)
    revised_pdf = pdf.sample(300, random_state=2)
    return pd.concat(
        [
            pdf,
            revised_pdf.assign(
                ts=revised_pdf["ts"] + 20 * SECOND, h=revised_pdf["h"] + 1
            ),
        ]
    )


def _generate_scalar_readings(rng: np.random.Generator) -> pd.DataFrame:
    times = pd.date_range(CUTOVER + 30 * SECOND, CUTOVER + 2 * HOUR, freq="7500ms")
    pdf = pd.DataFrame(
        {"ts": times, "f": np.round(rng.normal(30420, 5, len(times)), 2)}
    )
    pdf["received_at"] = times + pd.to_timedelta(
        rng.choice([2, 200_000], len(times)), "s"
    )
    _inject_nulls(pdf, "ts f", 0.02, rng)
    pdf = pd.concat(
        [pdf, pdf[::5].assign(f=lambda duplicates: duplicates["f"] + 1), pdf[::7]]
    )
    return pd.concat([pdf.assign(station="AAA"), pdf.assign(station="BBB")])


def _generate_disturbance(rng: np.random.Generator) -> pd.DataFrame:
    def generate_minutes(station: str, count: int, end: pd.Timestamp) -> pd.DataFrame:
        times = pd.date_range(end=end, periods=count, freq="min")
        return pd.DataFrame(
            {"station": station, "ts": times, "e_avg": _generate_variation(times, rng)}
        )

    # Gaps of exactly 120 and 121 minutes, in a history longer than the live job's lookback window.
    long_pdf = generate_minutes("AAA", 68_000, CUTOVER + HOUR).drop(
        [*range(100, 220), *range(900, 1021)]
    )
    _inject_nulls(long_pdf, "e_avg", 0.005, rng)
    short_frames = [
        generate_minutes("BBB", 1400, CUTOVER),
        generate_minutes("CCC", 1440, CUTOVER - DAY),
    ]
    pdf = pd.concat(
        [long_pdf, *short_frames, generate_minutes("ZZZ", 1500, CUTOVER)],
        ignore_index=True,
    )
    pdf.loc[::3, ["sq", "sc", "dist", "dlat"]] = [1.0, 2.0, 3.0, -0.00004]
    return pdf


def _generate_k_rows(rng: np.random.Generator) -> pd.DataFrame:
    window_ends = pd.date_range(CUTOVER - 60 * DAY, CUTOVER + 6 * HOUR, freq="3h")
    activity = (
        pd.Series(rng.normal(0, 1.5, len(window_ends))).ewm(alpha=0.3).mean().to_numpy()
    )
    pdf = pd.concat(
        [
            pd.DataFrame(
                {
                    "station": station,
                    "time_calc": window_ends + offset,
                    "level": activity,
                }
            )
            for station, offset in zip(
                ("AAA", "BBB", "CCC", "DDD", "ZZZ"), [0 * HOUR] * 4 + [HOUR]
            )
        ]
    ).sample(frac=0.9, random_state=3, ignore_index=True)
    pdf["range_h"] = np.round(
        np.exp(3 + pdf["level"] + rng.normal(0, 0.5, len(pdf))), 1
    )
    pdf["k_est"] = np.searchsorted(scale_k_limits(300), pdf["range_h"], "right")
    pdf["sr_run_id"], pdf["created_at"] = 2, pdf["time_calc"] + 5 * SECOND
    _inject_nulls(pdf, "range_h k_est sr_run_id created_at", 0.03, rng)
    return pdf


def _generate_curve_runs() -> tuple[list[dict], pd.DataFrame]:
    day_offsets = [-1.5, -1.8, -1.2, -30, -29, 1]
    sources = ["mixto", "mixto", "manual", "mixto", "mixto", None]
    runs = [
        {
            "run_id": run_id,
            "station": station,
            "run_time": CUTOVER + days * DAY,
            "run_source": source,
        }
        for run_id, (station, days, source) in enumerate(
            zip(["AAA"] * 3 + ["CCC"] * 2 + ["AAA"], day_offsets, sources), 1
        )
    ]
    # Run 2 has gaps, run 4 has only nulls, run 5 has no points, and run_id 40 is orphaned.
    minutes_by_run = {
        1: range(1440),
        2: range(20, 1400, 7),
        3: [5],
        4: [1, 2],
        6: [0],
        40: [9],
    }
    points = pd.concat(
        pd.DataFrame({"run_id": run_id, "minute_of_day": minutes})
        for run_id, minutes in minutes_by_run.items()
    )
    values = 27000 + 20 * np.cos(points["minute_of_day"] / 229)
    return runs, points.assign(sr_h=values.where(points["run_id"] != 4))


def _generate_iaga_files() -> list[dict]:
    def format_day(
        date: str, column_names: str, minutes: int, newline: str = "\n"
    ) -> str:
        lines = [
            " # DATE comes below |",
            f"DATE       TIME         DOY     {column_names}|",
        ] + [
            f"{time}.000 {time.dayofyear}  {26000 + m % 7}.25 -4000.5 14000 99999.00"
            for m, time in enumerate(pd.date_range(date, periods=minutes, freq="min"))
        ]
        return newline.join(lines) + newline

    # Deliberately malformed lines.
    malformed_lines = """
2025-12-31 24:00:00.000 365 1 2 3 4
2025-02-30 10:00:00.000 365 1 2 3 4
2025-12-31\t23:59:30.500\tx\t*****\tNaN\t1e3
2025-12-31 00:00:00.000 365 26100 -4000 1e999 .5 extra
DATE again
2025-12-31 23:5"""
    texts = {
        "aaa20251231.min": format_day("2025-12-31", "AAAX AAAY AAAZ AAAG ", 700)
        + malformed_lines,
        "AAA 20251231+v2 100%.MIN": format_day(
            "2025-12-31 11:00", "AAAZ AAAY AAAX AAAG", 90, "\r\n"
        ),
        "_bbb.min": format_day("2025-11-05", "BBBH BBBD BBBZ BBBF ", 600),
        ".bbb:short.min": format_day("2025-11-06", "BBBH BBBD BBBZ BBBF ", 599),
        "old/aaa.min": format_day("2025-12-01", "AAAX AAAY AAAZ AAAG ", 5),
        "../outside.min": format_day("2025-12-02", "AAAX AAAY AAAZ AAAG ", 5),
        "aaa.min.bak": format_day("2025-12-03", "AAAX AAAY AAAZ AAAG ", 5),
        "headless.min": "2025-12-04 00:00:00.000 338 1 2 3 4\n",
        "empty.min": "",
    }
    return [
        {
            "file_path": path,
            "file_text": text,
            "landed_at": CUTOVER + (i * 5 % 9) * HOUR,
        }
        for i, (path, text) in enumerate(texts.items())
    ]


def _generate_baseline_files() -> list[dict]:
    baseline_text = """HDZF 27000 30000 AAA 2024
311  27001.00   -520.00  14001.00    -12.00
\t311\t27003.00\t-522.00\t14003.00\t-14.00\r

312.5 1 2 3 4
313 n/a n/a n/a n/a
314 1 2
* 1 2 3 4 5
311  27005.00   -524.00  14005.00    -16.00  888.00 c
342  99999.00  99999.00  99999.00  99999.00  888.00 d
343  1 2 3 4 888.00 d
*
  Comments:
320 1 2 3 4
"""
    texts = {
        ("AAA", 2024): baseline_text,
        ("AAA", 2025): "320 99999 1 2 3",
        ("BBB", 2025): "",
    }
    return [
        {
            "file_path": f"{station}{year}.blv",
            "station": station,
            "file_year": year,
            "file_text": text,
        }
        for (station, year), text in texts.items()
    ]


def _generate_model_files() -> list[dict]:
    def make_model_json(date: str, **overrides) -> str:
        defaults = {"fecha_modelo": date, "quiet_days": ["2025-12-09", "2025-12-02"]}
        defaults |= {"coef": {"a0": 27010.5, "a1": int(date[-2:]) / 1000}}
        return json.dumps(
            {**defaults, "timestamp_utc": f"{date}T05:10:20.5Z", **overrides}, indent=2
        )

    # Some of these are deliberately truncated or have fields of the wrong type.
    texts = {
        "AAA/coef_SQ_poly1_20251230.json": make_model_json(
            "2025-12-30", source="sql", daily_mean_H=[{}]
        ),
        "AAA/coef_SQ_poly1_20251231.json": make_model_json(
            "2025-12-31", coef=7, ventana_end="soon"
        ),
        "AAA/coef_SQ_poly1_20260102.json": make_model_json("2026-01-02"),
        "AAA/coef_SQ_poly1_20260103.json.tmp": make_model_json("2026-01-03"),
        "elsewhere/coef_SQ_poly1_20260101.json": make_model_json(
            "2026-01-01", quiet_days=[]
        ),
        "CCC/coef_SQ_poly1_20251201.json": make_model_json("2025-12-01"),
        "CCC/coef_SQ_poly1_20251202.json": make_model_json("2025-12-02") + " junk",
        "CCC/coef_SQ_poly1_20251203.json": make_model_json("2025-12-03")[:-20],
        "DDD/coef_SQ_poly1_20251101.json": "[1, 2]",
        "DDD/coef_SQ_poly1_20251201.json": make_model_json("2025-12-01"),
        "ZZZ/coef_SQ_poly1_20251201.json": make_model_json("2025-12-01"),
        "ZZZ/coef_SQ_poly1_20251202.json": "",
    }
    return [
        {
            "file_path": path,
            "station": path[:3].replace("els", "BBB"),
            "file_text": text,
        }
        for path, text in texts.items()
    ]


def _generate_feed_payloads() -> list[dict]:
    def make_article(title, url: str, **fields) -> dict:
        return {"title": title, "url": f"https://{url}", **fields}

    # Synthetic headlines, sightings and Dst index pages, some of them deliberately malformed.
    articles = [
        make_article("Solar wind drives ring current", "a.example/1"),
        make_article(
            "\tSolar WIND calms\xa0",
            "a.example/1",
            publishedAt="2025-12-02",
            source=None,
        ),
        make_article("Solar wind again", "a.example/1"),
        None,
        "text",
        make_article(
            "Aurora borealis",
            "SkyAgency.example/2",
            publishedAt="2025-12-03",
            source={},
        ),
        make_article("Kp index up", "gossipmill.example/3"),
        make_article(
            "Big solar",
            "b.example/4",
            description="flare seen ",
            source={"name": " B "},
        ),
        make_article(None, "c.example/5", description="sunspot"),
    ]
    sightings = [
        {
            "properties": {
                "tweet_text": "",
                "body": 0,
                "text": "🌌" * 300,
                "timestamp": 1767225600,
            }
        },
        {
            "properties": {"body": "0", "place": False},
            "geometry": {"coordinates": ["-7.5", 60]},
        },
        {"properties": [], "geometry": {"coordinates": ["west"]}},
        5,
        None,
    ] * 2
    values = " ".join(str(-hour * 3 % 17 - 9) for hour in range(26))
    page = (
        f"<pre\n>\n30 {values}\r\n"
        "31 -5 -7 9999 -2 -105-110 -129999 4\n"
        "29-105-110 1 2 3 4 5\n"
        "28 1 2 3 4 "
    )
    bodies = [
        ("news", json.dumps({"articles": articles}), None),
        ("news", json.dumps({"articles": articles})[:-1], None),
        ("news", json.dumps({"articles": {"title": "cme"}}), None),
        ("aurora", json.dumps({"features": sightings}), None),
        ("aurora", json.dumps(sightings[:2]), None),
        ("aurora", json.dumps(sightings)[:-1], None),
        ("aurora", None, None),
        ("dst", page, "2025-12-01"),
        ("dst", page, "2025-11-15"),
        (
            "dst",
            page.replace("-5", "-6") + "\n31 -8 0 0 0 1\n0 1 2 3 4 5",
            "2025-12-01",
        ),
        ("dst", page, None),
        ("news", json.dumps({"articles": articles[::-1]}), None),
    ]
    payloads = [
        {"feed": feed, "body": body, "page_month": month, "http_status": status}
        for status in (200, 500)
        for feed, body, month in bodies
    ]
    return [
        {
            **payload,
            "payload_id": payload_id,
            "fetched_at": CUTOVER + payload_id * 7 % 12 * HOUR,
        }
        for payload_id, payload in enumerate(payloads)
    ]


def write_synthetic_dataset(output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    runs, points = _generate_curve_runs()
    tables = {
        "stations": register("AAA", cutover=CUTOVER + 30 * MINUTE)
        + register("BBB", "CCC", "DDD"),
        "variometer": _generate_variometer(rng),
        "scalar_readings": _generate_scalar_readings(rng),
        "archive_minutes": _generate_archive(rng),
        "iaga_files": _generate_iaga_files(),
        "baseline_files": _generate_baseline_files(),
        "model_files": _generate_model_files(),
        "feed_payloads": _generate_feed_payloads(),
        "disturbance_store": _generate_disturbance(rng),
        "k_store": _generate_k_rows(rng),
        "sr_runs": runs,
        "sr_curves": points,
    }
    write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict) -> None:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
