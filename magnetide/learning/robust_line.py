"""Fit the linear quiet-day model with Huber loss to limit the influence of disturbed periods.

Each iteration is a single aggregation over all stations. It evaluates several candidate steps per
station, from the always-safe iteratively reweighted least squares (IRLS) step to a near-Newton
step, and keeps the one with the lowest loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.scratch import materialize

HUBER_DELTA = 5.0
# Multipliers applied to the outliers' IRLS weights in the Hessian, one per candidate step.
OUTLIER_WEIGHTS = (1.0, 0.2, 0.02, 1e-3, 1e-6)
TOLERANCE = 1e-9
MAX_ITERATIONS = 200


def _evaluate_candidates(
    points: DataFrame, candidates: DataFrame, delta: float
) -> DataFrame:
    """Return each station's best candidate line with its mean loss, gradient and Hessian terms."""
    minute = F.col("m")
    residual = F.col("h") - F.col("a0") - F.col("a1") * minute
    is_inlier = F.abs(residual) <= delta
    terms = {
        "pull": F.when(is_inlier, residual).otherwise(F.signum(residual) * delta),
        "inlier": is_inlier.cast("double"),
        "outlier": F.when(is_inlier, 0.0).otherwise(delta / F.abs(residual)),
    }
    loss = F.when(is_inlier, residual * residual / 2).otherwise(
        delta * (F.abs(residual) - delta / 2)
    )
    evaluated = (
        points.join(candidates, "station")
        .groupBy(*candidates.columns)
        .agg(
            F.count("*").alias("n"),
            F.avg(loss).alias("loss"),
            *(
                F.avg(term * factor).alias(f"{name}{power}")
                for name, term in terms.items()
                for power, factor in enumerate((1, minute, minute * minute))
            ),
        )
    )
    best = F.min_by(
        F.struct(*evaluated.drop("station").columns), F.struct("loss", "trial")
    )
    return (
        evaluated.groupBy("station").agg(best.alias("best")).select("station", "best.*")
    )


def _propose_candidates(lines: DataFrame) -> DataFrame:
    """Solve the 2 x 2 system for each line's update step, once per outlier weight."""

    def hessian_term(power: int) -> Column:
        return F.col(f"inlier{power}") + F.col("trial") * F.col(f"outlier{power}")

    h0, h1, h2 = map(hessian_term, range(3))
    neg_grad0 = F.col("pull0")
    neg_grad1 = F.col("pull1")
    slope_step = F.coalesce(
        F.try_divide(h0 * neg_grad1 - h1 * neg_grad0, h0 * h2 - h1 * h1), F.lit(0.0)
    )
    return lines.withColumn("trial", F.explode(F.lit(list(OUTLIER_WEIGHTS)))).select(
        "station",
        "trial",
        (F.col("a0") + (neg_grad0 - h1 * slope_step) / h0).alias("a0"),
        (F.col("a1") + slope_step).alias("a1"),
        F.col("loss").alias("previous_loss"),
    )


def fit_robust_lines(points: DataFrame, delta: float = HUBER_DELTA) -> DataFrame:
    """Regress `h` on the minute of day `m` for each station, minimizing the mean Huber loss.

    Returns the columns `station, n, a0, a1, loss`.
    """
    points = points.select("station", F.col("m").cast("double"), "h")
    points = materialize(points, "huber-points")
    slope = F.coalesce(F.regr_slope("h", "m"), F.lit(0.0))
    least_squares = points.groupBy("station").agg(
        F.lit(1.0).alias("trial"),
        (F.avg("h") - slope * F.avg("m")).alias("a0"),
        slope.alias("a1"),
        F.lit(float("inf")).alias("previous_loss"),
    )
    is_improving = F.col("loss") < F.col("previous_loss") * (1 - TOLERANCE)
    lines = materialize(
        _evaluate_candidates(points, materialize(least_squares, "lines"), delta),
        "lines",
    )
    for _ in range(MAX_ITERATIONS):
        if lines.filter(is_improving).isEmpty():
            return lines.select("station", "n", "a0", "a1", "loss")
        updated_lines = _evaluate_candidates(
            points, _propose_candidates(lines.filter(is_improving)), delta
        )
        lines = materialize(
            updated_lines.unionByName(lines.filter(~is_improving)), "lines"
        )
    raise RuntimeError(f"the robust fit did not settle in {MAX_ITERATIONS} passes")
