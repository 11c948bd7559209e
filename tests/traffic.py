"""Measure a plan's shuffle volume as if every table exceeded the auto-broadcast threshold."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
_SHUFFLE_METRICS = {"rows": "shuffleRecordsWritten", "bytes": "shuffleBytesWritten"}


@contextmanager
def _simulate_large_input(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _LARGE_INPUT_CONF}
    try:
        for setting in _LARGE_INPUT_CONF.items():
            spark.conf.set(*setting)
        yield
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)


def measure_shuffle(df: DataFrame) -> Counter:
    """Execute `df` and return the total `rows` and `bytes` written by its shuffles."""
    with _simulate_large_input(df.sparkSession):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    totals = Counter()
    nodes = [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        for name, metric in _SHUFFLE_METRICS.items():
            if node.metrics().contains(metric):
                totals[name] += node.metrics().apply(metric).value()
    return totals
