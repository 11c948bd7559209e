"""Fit a compact quiet-day curve from daily harmonics and evaluate it on a held-out quiet day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from magnetide.functions.curves import harmonic_basis
from magnetide.operators.quiet_days import STATION_DAY_KEYS, explode_minutes, quiet_days

_RESULT_SCHEMA = """
    station string, test_day date, n_train bigint, n_test bigint, coefs array<double>,
    train_rmse double, test_rmse double
"""


def fit_harmonic_curves(
    summaries: DataFrame, harmonics: int = 4, min_days: int = 3
) -> DataFrame:
    """Fit a harmonic curve to each station's quiet days, holding out the latest for testing.

    Each day's `level` is subtracted before fitting. `coefs` holds the intercept, then the cosine
    and sine coefficients of each harmonic. Spark pre-aggregates the samples to a count, mean and
    variance per minute of day, which gives the same least-squares fit from at most 2,880 rows per
    station, regardless of the length of its history.
    """

    def fit_station(minute_stats: pd.DataFrame) -> pd.DataFrame:
        basis = harmonic_basis(minute_stats["m"].to_numpy(), harmonics)
        n, mean, variance, test_mask = (
            minute_stats[name].to_numpy() for name in ("n", "mean", "var", "test")
        )
        weight = np.sqrt(n * ~test_mask)
        coefs = np.linalg.lstsq(basis * weight[:, None], mean * weight)[0]
        squared_error = variance + (mean - basis @ coefs) ** 2
        result = minute_stats[["station", "test_day"]].head(1).assign(coefs=[coefs])
        for split, mask in (("train", ~test_mask), ("test", test_mask)):
            result[f"n_{split}"] = n[mask].sum()
            result[f"{split}_rmse"] = np.sqrt(
                np.average(squared_error[mask], weights=n[mask])
            )
        return result

    station_window = Window.partitionBy("station")
    quiet_day_keys = quiet_days(summaries).select(*STATION_DAY_KEYS)
    eligible_days = quiet_day_keys.withColumns(
        {
            "test_day": F.max("day").over(station_window),
            "n_days": F.count("*").over(station_window),
        }
    ).where(F.col("n_days") >= min_days)
    target = F.col("h") - F.col("level")
    is_test = F.col("day") == F.col("test_day")
    return (
        explode_minutes(
            summaries.join(eligible_days, STATION_DAY_KEYS), "day", "test_day", "level"
        )
        .groupBy("station", "test_day", is_test.alias("test"), "m")
        .agg(
            F.count("*").alias("n"),
            F.avg(target).alias("mean"),
            F.var_pop(target).alias("var"),
        )
        .groupBy("station")
        .applyInPandas(fit_station, _RESULT_SCHEMA)
    )
