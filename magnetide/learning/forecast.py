"""A forecast of each station's three-hour range, and so its K, one window ahead."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from magnetide.functions.clock import HOUR, HOURS_PER_DAY, shift, to_time_slot
from magnetide.functions.geomagnetic import classify_k_index
from magnetide.operators.closes import CLOSE_KEYS, WINDOW_HOURS
from magnetide.operators.samples import join_station_settings
from magnetide.scratch import materialize

# What is known at a close. Levels are logarithms of a range over the station's K9 limit, and the
# features are differences of levels, so one model serves all latitudes.
FEATURES = ("below_day", "below_month", "below_network", "network_unrest", "level")
RIDGE_PENALTY = 0.01
COEFFICIENT_DECIMALS = 8


def _build_examples(stored: DataFrame, stations: DataFrame) -> DataFrame:
    """Closes with the `FEATURES` of the close one window earlier, and the `change` of level."""
    level = F.col("level")
    hour = to_time_slot("time_calc", HOUR)
    history = Window.partitionBy("station").orderBy(hour)
    network = Window.partitionBy("time_calc")

    def below_mean_of(days: int) -> Column:
        # Two running totals cost one step per row; a sliding frame is summed anew for each.
        now, then = (
            history.rangeBetween(Window.unboundedPreceding, -back * HOURS_PER_DAY)
            for back in (0, days)
        )
        total, count = (
            running.over(now) - F.coalesce(running.over(then), F.lit(0))
            for running in (F.sum(level), F.count(level))
        )
        return total / count - level

    ranges = stored.filter(F.col("range_h") > 0).select(*CLOSE_KEYS, "range_h")
    known = (
        join_station_settings(ranges, stations, "k_limits")
        .withColumn("level", F.log("range_h") - F.log(F.element_at("k_limits", -1)))
        .withColumns({"below_day": below_mean_of(1), "below_month": below_mean_of(30)})
        .withColumn("below_network", F.avg(level).over(network) - level)
        .withColumn("network_unrest", -F.avg("below_month").over(network))
        .withColumn("time_calc", shift("time_calc", WINDOW_HOURS * HOUR))
        .select(*CLOSE_KEYS, F.col("range_h").alias("previous_range"), *FEATURES)
    )
    change = F.log("range_h") - F.log("previous_range")
    return ranges.join(known, CLOSE_KEYS).withColumns({"change": change, "hour": hour})


def _fit_ridge_regression(examples: DataFrame) -> Column:
    """The expected change of level by ridge regression, or none without any example.

    The features share one unit and are not standardised, so the penalty keeps the weights small
    even when few examples barely differ.
    """
    if examples.isEmpty():
        return F.lit(0.0)
    vectors = examples.withColumn("features", array_to_vector(F.array(*FEATURES)))
    ridge = LinearRegression(
        labelCol="change", regParam=RIDGE_PENALTY, standardization=False
    )
    model = ridge.setSolver("normal").fit(vectors)
    # Rounding keeps the order in which tasks were summed out of the predictions.
    fitted = model.intercept, *model.coefficients
    intercept, *weights = (
        round(float(value), COEFFICIENT_DECIMALS) for value in fitted
    )
    return (
        sum(F.col(name) * weight for name, weight in zip(FEATURES, weights)) + intercept
    )


def forecast_ranges(
    stored: DataFrame, stations: DataFrame, train_share: float = 0.8
) -> DataFrame:
    """Train on the earliest `train_share` of a K table's closes and predict the later ones."""
    examples = materialize(_build_examples(stored, stations), "forecast-examples")
    split = F.expr(f"percentile_disc({train_share}) WITHIN GROUP (ORDER BY hour)")
    is_training = F.col("hour") <= F.lit(examples.agg(split).first()[0])
    predicted = F.col("previous_range") * F.exp(
        _fit_ridge_regression(examples.filter(is_training))
    )
    return join_station_settings(
        examples.filter(~is_training), stations, "k_limits"
    ).select(
        *CLOSE_KEYS,
        "range_h",
        "previous_range",
        predicted.alias("predicted_range"),
        classify_k_index(predicted, F.col("k_limits")).alias("predicted_k"),
    )
