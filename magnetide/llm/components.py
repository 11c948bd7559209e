"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from magnetide.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Roots themselves are omitted from the result. The number of iterations is logarithmic in the
    component diameter, and no step collects a node's adjacency list.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "root"
    )
    directed_edges = edges.select(*endpoints)
    while True:
        directed_edges = materialize(
            directed_edges.filter(F.col("node") != F.col("root")).distinct(), "links"
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every `node` has exactly one root and is not itself a root."""
    endpoints = edges.select("node", F.lit(1).alias("below")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("below").alias("below"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("below") > 0) & (F.col("links") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    # Materialize the aggregate so that Spark can split skewed join partitions for high-degree roots.
    joined = edges.join(materialize(min_neighbours, "lowest"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return edges.join(min_neighbours, "node").select(
        F.explode(F.array("node", "root")).alias("node"), F.col("lowest").alias("root")
    )
