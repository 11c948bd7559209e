"""Cluster station days by their daily variation profile to distinguish storm days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from magnetide.functions.clock import HOURS_PER_DAY
from magnetide.operators.quiet_days import STATION_DAY_KEYS
from magnetide.scratch import materialize

DAYS_PER_TASK = 2_000
MAX_ATTEMPTS = 20
INITIAL_MAX_ITERATIONS = 500
# Clustering has converged when, for at least SETTLED_SHARE of days, the distance to the assigned
# centroid is at most SETTLED_FACTOR times the distance to the nearest centroid.
SETTLED_SHARE, SETTLED_FACTOR = 0.99, 1.01


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) ** 2)
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _assign_clusters(days: DataFrame, k: int, iterations: int) -> DataFrame:
    """Run k-means and add each day's `cluster` and `distance` to the mean of that cluster.

    If a run leaves a cluster empty or does not converge, retry with a new seed and twice the
    iteration limit.
    """
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    for seed in range(MAX_ATTEMPTS):
        estimator = KMeans(
            k=k, seed=seed, initSteps=5, tol=0.0, maxIter=iterations << seed
        )
        clustered = estimator.setPredictionCol("cluster").fit(days).transform(days)
        centroids = [
            centre
            for _, centre in sorted(
                clustered.groupBy("cluster").agg(mean_profile).collect()
            )
        ]
        if len(centroids) < k:
            continue
        distances = F.transform(F.lit(centroids), _euclidean_distance)
        clustered = clustered.withColumn("distance", distances[F.col("cluster")])
        is_converged = F.col("distance") <= SETTLED_FACTOR * F.array_min(distances)
        if clustered.agg(F.avg(is_converged.cast("int"))).first()[0] >= SETTLED_SHARE:
            return clustered
    raise RuntimeError(f"found no settled grouping into {k} non-empty clusters")


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, iterations: int = INITIAL_MAX_ITERATIONS
) -> DataFrame:
    """Return `amplitude`, `cluster` and centroid `distance` for each day with a complete `profile`.

    Fewer than `n_clusters` clusters are produced only if there are fewer distinct profiles.
    """
    complete_profiles = profiles.filter(
        F.forall("profile", lambda value: value.isNotNull())
    )
    days = materialize(
        complete_profiles.select(*STATION_DAY_KEYS, "profile"), "day-profiles"
    )
    k = days.select("profile").distinct().limit(n_clusters).count()
    if k > 1:
        # K-means initialisation samples per partition, so fix the partitioning and row order to
        # make results reproducible.
        partitioned_days = (
            days.repartition(days.count() // DAYS_PER_TASK + 1, *STATION_DAY_KEYS)
            .sortWithinPartitions(*STATION_DAY_KEYS)
            .withColumn("features", array_to_vector("profile"))
        )
        days = _assign_clusters(partitioned_days, k, iterations)
    else:
        days = days.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    amplitude = F.array_max("profile") - F.array_min("profile")
    return days.select(
        *STATION_DAY_KEYS, amplitude.alias("amplitude"), "cluster", "distance"
    )
