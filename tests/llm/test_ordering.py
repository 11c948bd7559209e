from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from magnetide.llm.ordering import with_global_row_number, with_running_total
from tests.llm.corpus import table


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session with AQE coalescing disabled, so small DataFrames keep many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_running_total_spans_partitions_and_resets_per_key(scattered):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot"] * 6 + ["a", "z", None]), rng.randint(0, 9))
        for i in range(300)
    ]
    totals, expected = Counter(), []
    for i, key, value in rows:
        totals[key] += value
        expected.append((i, key, value, totals[key]))
    input_df = table(scattered, rows, "i int, key string, value int")
    result_df = with_running_total(input_df, ["i"], "value", "sum", per="key")
    assert sorted(map(tuple, result_df.collect())) == expected


def test_global_row_number_distributes_ties_across_partitions(scattered):
    input_df = scattered.range(0, 800, 1, 8).select(F.lit(1).alias("same"))
    numbered_df = with_global_row_number(input_df, ["same"], "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(800))
    assert len(numbered_df.inputFiles()) >= 4
