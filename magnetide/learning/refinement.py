"""Iteratively refine the quiet-day selection using residuals from the fitted quiet-day curve."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from magnetide.functions.clock import HOURS_PER_DAY
from magnetide.functions.curves import build_curve_matrix
from magnetide.operators.closes import WINDOW_MINUTES
from magnetide.operators.k_index import MIN_VALID_MINUTES
from magnetide.operators.quiet_days import (
    QUIET_DAYS_PER_MONTH,
    STATION_DAY_KEYS,
    quiet_days,
)
from magnetide.operators.samples import join_station_settings

MIN_DAYS = 3
QUIET_K_THRESHOLD = 3
_DAYS_IN_MONTH = 31
_RESULT_SCHEMA = (
    "station string, day date, worst_range double, rounds int, stop_reason string"
)


def _max_residual_ranges(
    h: np.ndarray, profiles: np.ndarray, curve_matrix: np.ndarray
) -> np.ndarray:
    """Return each day's maximum 3-hour residual range relative to the curve fitted to `profiles`.

    Blocks with fewer than `MIN_VALID_MINUTES` valid minutes are ignored.
    """
    valid_hours = np.flatnonzero(~np.isnan(profiles).all(axis=0))
    anchors = np.interp(
        np.arange(HOURS_PER_DAY),
        valid_hours,
        np.nanmedian(profiles[:, valid_hours], axis=0),
    )
    residual_blocks = (h - anchors @ curve_matrix).reshape(len(h), -1, WINDOW_MINUTES)
    has_coverage = (~np.isnan(residual_blocks)).sum(axis=2) >= MIN_VALID_MINUTES
    ranges = np.fmax.reduce(residual_blocks, axis=2) - np.fmin.reduce(
        residual_blocks, axis=2
    )
    return np.where(has_coverage, ranges, 0).max(axis=1)


def refine_quiet_days(
    summaries: DataFrame, stations: DataFrame, max_iterations: int = 10
) -> DataFrame:
    """Reselect the quiet days for each station and month until the selection converges.

    Each iteration fits a spline to the selected days, then selects the days with the smallest
    maximum residual range (`worst_range`) below the K 3 limit. `stop_reason` is "stable",
    "too_few" (the previous selection is kept) or "limit" (`max_iterations` was reached). Months
    are independent, so each one iterates locally within a task.
    """
    curve_matrix = build_curve_matrix()

    def refine_month(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        profiles, h = (
            np.stack(days[name]).astype(float) for name in ("profile", "minutes")
        )
        selection = np.flatnonzero(days["rank"] <= QUIET_DAYS_PER_MONTH)
        iterations, stop_reason = 0, None
        while stop_reason is None:
            iterations += 1
            max_ranges = _max_residual_ranges(h, profiles[selection], curve_matrix)
            sorted_indices = np.argsort(max_ranges, kind="stable")
            quiet_indices = sorted_indices[
                max_ranges[sorted_indices] < days["limit"][0]
            ]
            new_selection = np.sort(quiet_indices[:QUIET_DAYS_PER_MONTH])
            if len(new_selection) < MIN_DAYS:
                stop_reason = "too_few"
            elif np.array_equal(new_selection, selection):
                stop_reason = "stable"
            else:
                selection = new_selection
                stop_reason = "limit" if iterations == max_iterations else None
        result = days[STATION_DAY_KEYS].assign(
            worst_range=max_ranges, rounds=iterations, stop_reason=stop_reason
        )
        return result.iloc[selection]

    group_keys = ["station", "month"]
    candidates = (
        join_station_settings(
            quiet_days(summaries, _DAYS_IN_MONTH), stations, "k_limits"
        )
        .withColumn("limit", F.element_at("k_limits", QUIET_K_THRESHOLD))
        .withColumn("n_days", F.count("*").over(Window.partitionBy(*group_keys)))
        .where(F.col("n_days") >= MIN_DAYS)
    )
    return candidates.groupBy(*group_keys).applyInPandas(refine_month, _RESULT_SCHEMA)
