from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from magnetide.llm import queries
from magnetide.llm.vector_search import ApproximationFile, VectorIndex, quantize_vector
from tests.llm.corpus import assert_matches_sql, table, add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def best(vectors, query_id, k):
    scores = vectors @ vectors[query_id]
    return sorted((-int(score), i) for i, score in enumerate(scores) if i != query_id)[
        :k
    ]


@pytest.mark.parametrize(
    "spread, bits", [(1, 1), (2, 6), (500, 2), (500, 6), (7 * 10**8, 8)]
)
def test_distance_bounds_hold_and_search_terminates_early(spread, bits):
    vectors = np.random.default_rng(bits).integers(-spread, spread + 1, (2000, 16))
    vectors[::3] = vectors[0]
    va_file = ApproximationFile.build(np.arange(2000), vectors, bits)
    for query_id, (lower, upper) in enumerate(va_file.bounds(vectors[:12])):
        exact = -(vectors @ vectors[query_id])
        assert (lower <= exact).all() and (exact <= upper).all()
        rows, distances, num_read = va_file.nearest(
            vectors[query_id], query_id, lower, upper, 5
        )
        assert list(zip(distances, rows)) == best(vectors, query_id, 5)
        assert bits < 6 or num_read < 800


def test_multi_block_search_with_ties_matches_brute_force(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 4))
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = VectorIndex.build(vectors_df, bits=2, rows_per_block=70)
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 7, queries_per_block=11
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (query_id, rank, i, -distance)
        for query_id in range(0, 300, 10)
        for rank, (distance, i) in enumerate(best(vectors, query_id, 7), 1)
    ]


@pytest.mark.parametrize("largest", [127, 255, 32_768, 2**31])
def test_scores_are_exact_for_components_at_dtype_limits(spark, largest):
    extreme_id = -(2**62)
    vectors_df = table(
        spark,
        [(extreme_id, [largest, 0]), (1, [largest - 1, 1]), (2, [0, largest])],
        VECTORS_SCHEMA,
    )
    queries_df = table(
        spark, [(7, [largest, 1]), (7, [-1, largest, 5])], VECTORS_SCHEMA
    )
    neighbors = (
        VectorIndex.build(vectors_df, rows_per_block=2).search(queries_df, 1).collect()
    )
    assert sorted(map(tuple, neighbors)) == [
        (7, 1, extreme_id, largest**2),
        (7, 1, 2, largest**2),
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [(0, [1.0, -0.001])] * 2 + [
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [1.0]),
    ]
    rows += enumerate(invalid_vectors, 4)
    raw_df = add_conflicting_columns(table(spark, rows, "vec_id long, v array<float>"))
    vectors_df = raw_df.withColumn("vector", quantize_vector(F.col("v"), 1024))
    index = VectorIndex.build(vectors_df)
    neighbors = index.search(vectors_df.filter("vec_id % 4 = 0"), 10).collect()
    assert sorted(map(tuple, neighbors)) == [
        (0, 1, 1, 524_288),
        (0, 2, 2, 0),
        (0, 3, 3, -2048),
    ]
    assert index.search(vectors_df.limit(0), 1).count() == 0
    assert VectorIndex.build(vectors_df.limit(0)).search(vectors_df, 1).count() == 0


def test_nearest_vectors_query_matches_sql(spark, recorded):
    result_df = queries.nearest_vectors(spark, recorded)
    assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, recorded)
