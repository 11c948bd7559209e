"""The quiet curve (SR): the expected daily variation of H in the absence of magnetic activity."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from magnetide.functions.arrays import interpolate_profile, sorted_median
from magnetide.functions.clock import (
    HOURS_PER_DAY,
    MINUTES_PER_DAY,
    format_minute_of_day,
    to_utc_date,
    minute_of_day,
)
from magnetide.functions.curves import (
    SPLINE,
    build_coefficient_matrix,
    build_curve_matrix,
    compute_fit_metrics,
)
from magnetide.functions.values import all_not_null
from magnetide.operators.lookups import broadcast_if_small
from magnetide.operators.ordering import repartition_across_cores
from magnetide.operators.packed import split_batches
from magnetide.operators.quiet_days import (
    STATION_DAY_KEYS,
    LookbackPolicy,
    choose_lookback,
)
from magnetide.scratch import materialize

# `run_source` of curves built from both archive and variometer data.
MIXED_SOURCE = "mixto"
DEGREES = (3, 4, 5, 6, 7, 8)
RANK_DECIMALS = 12
PROVENANCE_COLUMNS = ("sr_start", "sr_end", "quiet_days_used", "sr_months_used")


@dataclass(frozen=True)
class CurveModels:
    """Candidate curve models. The one with the lowest RMSE plus weighted roughness is selected."""

    spline: bool = True
    poly_degrees: Sequence[int] = DEGREES
    cheb_degrees: Sequence[int] = DEGREES
    roughness_weight: float = 0.001

    def __post_init__(self) -> None:
        if not self.degrees:
            raise ValueError("at least one candidate curve is needed")

    @property
    def degrees(self) -> dict[str, int | None]:
        """Polynomial degree by model name, in tie-breaking order."""
        return {
            **({SPLINE: None} if self.spline else {}),
            **{f"poly_{degree}": degree for degree in self.poly_degrees},
            **{f"cheb_{degree}": degree for degree in self.cheb_degrees},
        }

    def compare(self, anchors: np.ndarray) -> dict[str, np.ndarray]:
        """Return `rmse`, `roughness`, `score` and `rank` as arrays of shape (days, models)."""
        metrics = {
            degree: compute_fit_metrics(anchors, degree)
            for degree in set(self.degrees.values())
        }
        rmse, roughness = np.stack(
            [metrics[degree] for degree in self.degrees.values()], axis=2
        )
        score = rmse + self.roughness_weight * roughness
        sort_indices = np.argsort(score.round(RANK_DECIMALS), kind="stable")
        rank = np.argsort(sort_indices).astype(np.int32) + 1
        return {"rmse": rmse, "roughness": roughness, "score": score, "rank": rank}

    def best(self, anchors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each day's best `model` and its `shape`, evaluated at every minute."""
        best_models = np.array(list(self.degrees))[
            self.compare(anchors)["rank"].argmin(axis=1)
        ]
        shapes = np.empty((len(anchors), MINUTES_PER_DAY))
        for name in set(best_models):
            shapes[best_models == name] = anchors[
                best_models == name
            ] @ build_curve_matrix(self.degrees[name])
        return {"model": best_models, "shape": shapes}


def hourly_anchors(profiles: DataFrame, lookbacks: DataFrame) -> DataFrame:
    """Add `anchors`, `n_days` and `level` to each row of `lookbacks` that has `quiet_days`.

    An hour's anchor is the median of that hour across the quiet days' `profiles`, and `n_days`
    counts the days with data for it. Hours with no data are interpolated from their neighbours.
    """
    day_profiles = profiles.select(
        "station", F.col("day").alias("quiet_day"), "level", "profile"
    )
    grouped = (
        lookbacks.withColumn("quiet_day", F.explode("quiet_days"))
        .join(day_profiles, ["station", "quiet_day"])
        .transform(repartition_across_cores, *STATION_DAY_KEYS)
        .groupBy(*lookbacks.columns)
        .agg(
            F.sort_array(F.collect_list("level")).alias("levels"),
            F.collect_list("profile").alias("profiles"),
        )
    )

    def get_hour_values(hour: Column) -> Column:
        return F.sort_array(
            F.array_compact(F.transform("profiles", lambda profile: profile[hour]))
        )

    def build_anchor(values: Column, hour: Column) -> Column:
        point = F.struct(hour.alias("slot"), sorted_median(values).alias("value"))
        return F.when(F.size(values) > 0, point)

    hours = F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))
    return (
        grouped.withColumn("hours", F.transform(hours, get_hour_values))
        .withColumn("known", F.array_compact(F.transform("hours", build_anchor)))
        .select(
            *lookbacks.columns,
            interpolate_profile(F.col("known"), HOURS_PER_DAY).alias("anchors"),
            F.transform("hours", lambda values: F.size(values)).alias("n_days"),
            sorted_median(F.col("levels")).alias("level"),
        )
    )


def _apply_daily_fit(
    days: DataFrame, fit: Callable[[np.ndarray], dict[str, np.ndarray]], fit_ddl: str
) -> DataFrame:
    """Call `fit` on `anchors` as a matrix with one row per day, and append the returned columns."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            anchors = batch["anchors"].flatten().to_numpy().reshape(-1, HOURS_PER_DAY)
            for name, values in fit(anchors).items():
                batch = batch.append_column(name, pa.array(list(values)))
            yield batch

    return days.mapInArrow(
        fit_batches, StructType([*days.schema, *StructType.fromDDL(fit_ddl)])
    )


def polynomial_coefficients(
    anchors: DataFrame, degrees: Sequence[int] = DEGREES
) -> DataFrame:
    """Fit least-squares polynomials to the anchors, in both the power and Chebyshev bases.

    Returns one row per station day, `degree` and `term`.
    """

    def fit(anchor_matrix: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: anchor_matrix
            @ np.hstack(
                [build_coefficient_matrix(family, degree) for degree in degrees]
            )
            for name, family in (("power_coef", "poly"), ("cheb_coef", "cheb"))
        }

    terms = [(degree, term) for degree in degrees for term in range(degree + 1)]
    degree, term = (F.lit(list(values)) for values in zip(*terms))
    coefficients = F.arrays_zip(
        degree.alias("degree"), term.alias("term"), "power_coef", "cheb_coef"
    )
    fit_ddl = "power_coef array<double>, cheb_coef array<double>"
    fitted = _apply_daily_fit(
        anchors.select(*STATION_DAY_KEYS, "anchors"), fit, fit_ddl
    )
    return fitted.select(*STATION_DAY_KEYS, F.inline(coefficients))


def rank_models(anchors: DataFrame, models: CurveModels = CurveModels()) -> DataFrame:
    """Return `rmse`, `roughness`, `score` and `rank` per station day and candidate `model`."""
    fit_ddl = "rmse array<double>, roughness array<double>, score array<double>, rank array<int>"
    scored = _apply_daily_fit(
        anchors.select(*STATION_DAY_KEYS, "anchors"), models.compare, fit_ddl
    )
    model_names = F.lit(list(models.degrees)).alias("model")
    metrics = F.arrays_zip(model_names, "rmse", "roughness", "score", "rank")
    return scored.select(*STATION_DAY_KEYS, F.inline(metrics))


def build_quiet_curves(
    profiles: DataFrame,
    targets: DataFrame,
    lookback: LookbackPolicy = LookbackPolicy(),
    models: CurveModels = CurveModels(),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the best `model` and its `curve` for each target station day with enough quiet days.

    The curve is absolute H at the 1,440 minutes of the day, and `PROVENANCE_COLUMNS` describe the
    data it was fitted on. The targets' `passthrough_cols` are joined before fitting, while the rows
    are still small.
    """
    lookbacks = choose_lookback(profiles, targets, lookback)
    if passthrough_cols:
        lookbacks = lookbacks.join(
            targets.select(*STATION_DAY_KEYS, *passthrough_cols), STATION_DAY_KEYS
        )
    anchors = hourly_anchors(profiles, lookbacks)
    return _apply_daily_fit(
        anchors, models.best, "model string, shape array<double>"
    ).select(
        *STATION_DAY_KEYS,
        "model",
        F.transform("shape", lambda value: value + F.col("level")).alias("curve"),
        "sr_start",
        "sr_end",
        F.size("quiet_days").alias("quiet_days_used"),
        F.col("months_used").alias("sr_months_used"),
        *passthrough_cols,
    )


def interpolate_curves(points: DataFrame) -> DataFrame:
    """Interpolate a full `curve` per `run_id`; `known` lists the minutes with a saved value."""
    point = F.struct(F.col("minute_of_day").alias("slot"), F.col("sr_h").alias("value"))
    runs = points.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.when(all_not_null("sr_h"), point))).alias(
            "points"
        )
    )
    curve = interpolate_profile(F.col("points"), MINUTES_PER_DAY)
    return runs.select(
        "run_id", curve.alias("curve"), F.col("points.slot").alias("known")
    )


def interpolate_curve_points(points: DataFrame) -> DataFrame:
    """Return all 1,440 points of each saved run, flagging the interpolated ones as `filled`."""
    minutes = F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))
    return (
        interpolate_curves(points)
        .withColumn("holes", F.array_except(minutes, "known"))
        .select(
            "run_id",
            "holes",
            F.posexplode_outer("curve").alias("minute_of_day", "sr_h"),
        )
        .withColumn("filled", F.array_contains("holes", F.col("minute_of_day")))
        .drop("holes")
    )


def get_current_runs(runs: DataFrame, source: str = MIXED_SOURCE) -> DataFrame:
    """Return the latest run from `source` and the run count `n_versions` per station and `day`."""
    header = F.struct("run_id", "run_time", *PROVENANCE_COLUMNS, "notes")
    return (
        runs.filter(F.col("run_source") == source)
        .groupBy("station", to_utc_date("run_time").alias("day"))
        .agg(
            F.max_by(header, "run_id").alias("run"),
            F.count("*").cast("int").alias("n_versions"),
        )
        .select(*STATION_DAY_KEYS, "run.*", "n_versions")
    )


def get_saved_curves(days: DataFrame, runs: DataFrame, points: DataFrame) -> DataFrame:
    """Return the current run, if any, of each station day; `curve` is null if it has no points."""
    matched_runs = get_current_runs(runs).join(days, STATION_DAY_KEYS, "left_semi")
    run_ids = broadcast_if_small(materialize(matched_runs.select("run_id"), "run-ids"))
    curves = interpolate_curves(points.join(run_ids, "run_id", "left_semi"))
    model = F.nullif(F.regexp_extract("notes", r"^model=(\w+)", 1), F.lit(""))
    return matched_runs.join(curves, "run_id", "left").select(
        *STATION_DAY_KEYS,
        "run_id",
        "run_time",
        "notes",
        model.alias("model"),
        "curve",
        *PROVENANCE_COLUMNS,
    )


def subtract_saved_curves(
    minutes: DataFrame, runs: DataFrame, points: DataFrame
) -> DataFrame:
    """Return each minute with its day's current `run_id`, curve value `sr_h` and residual `rh`."""
    curves = get_saved_curves(get_current_runs(runs), runs, points)
    return (
        minutes.withColumn("day", to_utc_date("ts"))
        .join(curves, STATION_DAY_KEYS, "left")
        .withColumn("sr_h", F.get("curve", minute_of_day("ts")))
        .select(
            "station",
            "ts",
            "h",
            "run_id",
            "sr_h",
            (F.col("h") - F.col("sr_h")).alias("rh"),
        )
    )


def curve_view(
    runs: DataFrame,
    points: DataFrame,
    *,
    run_id: int | None = None,
    latest_only: bool = False,
) -> DataFrame:
    """Join saved runs to their stored points: all runs, one `run_id`, or each station's latest.

    Raises LookupError if `run_id` does not exist.
    """
    recency_window = Window.partitionBy("station").orderBy(
        F.desc("run_time"), F.desc("run_id")
    )
    headers = runs.drop("notes").withColumn(
        "is_latest", F.row_number().over(recency_window) == 1
    )
    if run_id is not None:
        is_requested_run = F.col("run_id") == run_id
        if runs.filter(is_requested_run).isEmpty():
            raise LookupError(f"quiet curve run {run_id} not found")
        headers = headers.filter(is_requested_run)
    if latest_only:
        headers = headers.filter("is_latest")
    label = format_minute_of_day(F.col("minute_of_day")).alias("label")
    joined = headers.join(points, "run_id", "left")
    return joined.select(*headers.columns, "minute_of_day", label, "sr_h")
