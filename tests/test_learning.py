"""Validate models against reference implementations, optimality conditions and holdout accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from magnetide.learning.day_shapes import cluster_profiles
from magnetide.learning.forecast import forecast_ranges
from magnetide.queries import learning
from magnetide.sources.dataset import Dataset
from tests import brute_force as slow
from tests.compare import assert_frames_equal, to_pandas
from tests.made_up import CUTOVER, to_spark_df, register


def reference_refine_quiet_days(days: dict, threshold: float) -> list[tuple]:
    selected = slow.select_quiet_days(days)
    for iteration in range(1, 11):
        curve = slow.spline(slow.compute_anchors([days[day] for day in selected]))
        max_ranges = {}
        for day, h in days.items():
            blocks = (h - curve[slow.minute_of_day(h.index)]).groupby(h.index.hour // 3)
            max_ranges[day] = (blocks.max() - blocks.min())[blocks.size() >= 120].max()
        candidates = sorted(
            sorted(
                (day for day in days if max_ranges[day] < threshold), key=max_ranges.get
            )[:5]
        )
        reason = (
            "too_few"
            if len(candidates) < 3
            else "stable" if candidates == selected else "limit"
        )
        if reason != "limit":
            break
        selected = candidates
    return [(day, max_ranges[day], iteration, reason) for day in selected]


@pytest.mark.checks(query=learning.refine_quiet_days)
def test_refine_quiet_days(actual, network):
    rows = []
    for station in network.stations:
        for month in {day.to_period("M") for day in station.days}:
            days = {
                day: h for day, h in station.days.items() if day.to_period("M") == month
            }
            if len(days) >= 3:
                rows += [
                    (station.code, *row)
                    for row in reference_refine_quiet_days(
                        days, station.settings.k_limits[2]
                    )
                ]
    assert_frames_equal(actual, pd.DataFrame(rows, columns=actual.columns))


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 5, abs_residuals**2 / 2, 5 * (abs_residuals - 2.5)
    ).mean()


@pytest.mark.checks(query=learning.robust_linear_sq)
def test_robust_linear_fit_minimises_huber_loss(actual, network):
    actual = to_pandas(actual).set_index("station")
    stations = [station for station in network.stations if station.days]
    assert sorted(actual.index) == [station.code for station in stations]
    for station in stations:
        h = pd.concat(station.days[day] for day in slow.select_quiet_days(station.days))
        minutes = slow.minute_of_day(h.index)
        h = h.to_numpy()
        fit = actual.loc[station.code]
        residuals = np.zeros(len(h))
        for _ in range(500):
            weights = 5 / np.maximum(np.abs(residuals), 5)
            residuals = h - np.polyval(
                np.polyfit(minutes, h, 1, w=np.sqrt(weights)), minutes
            )
        assert fit["n"] == len(h)
        assert fit["loss"] == pytest.approx(
            huber_loss(h - fit["a0"] - fit["a1"] * minutes), rel=1e-9
        )
        assert fit["loss"] <= huber_loss(residuals) * (1 + 1e-7)


@pytest.mark.checks(query=learning.learn_harmonic_quiet_curve)
def test_harmonic_curve_fit_excludes_holdout_day(actual, network):
    def build_features_and_targets(
        days: list[pd.Series],
    ) -> tuple[np.ndarray, np.ndarray]:
        targets = pd.concat(h - h.median() for h in days)
        angle = 2 * np.pi * slow.minute_of_day(targets.index) / 1440
        harmonics = [
            trig_fn(k * angle) for k in range(1, 5) for trig_fn in (np.cos, np.sin)
        ]
        return np.column_stack([angle**0, *harmonics]), targets.to_numpy()

    rows = []
    for station in network.stations:
        if len(quiet_days := slow.select_quiet_days(station.days)) >= 3:
            days = [station.days[day] for day in quiet_days]
            splits = build_features_and_targets(days[:-1]), build_features_and_targets(
                days[-1:]
            )
            coefs = np.linalg.lstsq(*splits[0])[0]
            rmses = [np.sqrt(np.mean((x @ coefs - y) ** 2)) for x, y in splits]
            rows.append(
                (
                    station.code,
                    quiet_days[-1],
                    *(len(y) for _, y in splits),
                    coefs,
                    *rmses,
                )
            )
    assert_frames_equal(actual, pd.DataFrame(rows, columns=actual.columns))


@pytest.mark.checks(query=learning.cluster_daily_profiles)
def test_clustering_assigns_nearest_centroid_and_is_deterministic(
    actual, network, spark
):
    profiles = pd.DataFrame(
        {
            (s.code, day): slow.profile(h)
            for s in network.stations
            for day, h in s.days.items()
        }
    ).T.dropna()
    assignments = actual.set_index(["station", "day"]).loc[profiles.index]
    centroids = profiles.groupby(assignments["cluster"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert len(actual) == len(profiles) and list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        assignments["amplitude"], profiles.max(axis=1) - profiles.min(axis=1)
    )
    assert np.allclose(
        assignments["distance"],
        distances[np.arange(len(assignments)), assignments["cluster"]],
    )
    assert np.allclose(assignments["distance"], distances.min(axis=1))
    assert_frames_equal(learning.cluster_daily_profiles(spark, network.folder), actual)


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_cluster_count_is_capped_at_distinct_profile_count(spark, distinct):
    profiles = spark.range(4 * distinct).select(
        F.lit("AAA").alias("station"),
        F.date_from_unix_date(F.col("id").cast("int")).alias("day"),
        F.array_repeat(F.pow(100, F.floor(F.col("id") / 4)), 24).alias("profile"),
    )
    assignments = to_pandas(cluster_profiles(profiles))
    assert set(assignments["cluster"]) == set(range(distinct))
    assert np.allclose(assignments["distance"], 0)


@pytest.mark.checks(query=learning.forecast_k)
def test_forecast_beats_persistence_baseline_on_holdout(actual, network):
    k_records = network["k_store"].query("range_h > 0").merge(network["stations"])
    lagged = k_records[["station"]].assign(
        time_calc=k_records["time_calc"] + 3 * slow.HOUR,
        previous_range=k_records["range_h"],
    )
    examples = k_records.merge(lagged).sort_values("time_calc")
    split_time = examples["time_calc"].iloc[int(np.ceil(0.8 * len(examples))) - 1]
    input_columns = list(actual.columns[:4])
    assert_frames_equal(
        actual[input_columns],
        examples[examples["time_calc"] > split_time][input_columns],
    )

    def mean_abs_log_error(prediction_col: str) -> float:
        return np.abs(np.log(actual[prediction_col] / actual["range_h"])).mean()

    assert mean_abs_log_error("predicted_range") <= 0.95 * mean_abs_log_error(
        "previous_range"
    )
    for row in actual.merge(network["stations"]).itertuples():
        assert row.predicted_k == (row.k_limits <= row.predicted_range).sum()


def test_forecast_does_not_leak_future_data(spark, awkward):
    data = Dataset(spark, awkward)
    cutoff = F.lit("2025-12-30 00:00:00Z").cast("timestamp")
    scale_factor = F.when(F.col("time_calc") >= cutoff, 7).otherwise(1)
    perturbed_df = data["k_store"].withColumn(
        "range_h", F.col("range_h") * scale_factor
    )
    before, after = (
        forecast_ranges(k_df, data["stations"]).where(F.col("time_calc") <= cutoff)
        for k_df in (data["k_store"], perturbed_df)
    )
    assert_frames_equal(after.drop("range_h"), before.drop("range_h"), 1e-9)


@pytest.mark.parametrize("closes", [6, 14])
def test_forecast_fits_small_training_set(spark, closes):
    times = pd.date_range(CUTOVER, periods=closes, freq="3h")
    rows = {
        "station": "AAA",
        "time_calc": times,
        "range_h": [10.0, 40.0] * (closes // 2),
    }
    stations = to_spark_df(spark, "stations", register("AAA"))
    forecast = to_pandas(forecast_ranges(to_spark_df(spark, "k_store", rows), stations))
    assert len(forecast) and np.allclose(
        forecast["predicted_range"], forecast["range_h"], rtol=0.1
    )


def test_unconverged_clustering_continues_and_reports_distance_to_centroid(spark):
    profiles = np.random.default_rng(1).normal(size=(200, 24)).cumsum(axis=1)
    rows = [
        (f"S{n:03}", CUTOVER.date(), profile)
        for n, profile in enumerate(profiles.tolist())
    ]
    profiles_df = spark.createDataFrame(
        rows, "station string, day date, profile array<double>"
    )
    assignments = to_pandas(cluster_profiles(profiles_df, iterations=1)).sort_values(
        "station"
    )
    centroids = (
        pd.DataFrame(profiles)
        .groupby(assignments["cluster"].to_numpy())
        .mean()
        .to_numpy()
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        assignments["distance"], distances[np.arange(200), assignments["cluster"]]
    )
    assert (assignments["distance"] <= 1.01 * distances.min(axis=1)).mean() >= 0.99
