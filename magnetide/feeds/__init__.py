"""Parse raw responses from polled space-weather feeds into clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_successful_responses(payloads: DataFrame, feed: str) -> DataFrame:
    """Return the responses for `feed` that have HTTP status 200 and a non-null body."""
    is_successful = (F.col("http_status") == 200) & F.col("body").isNotNull()
    return payloads.filter((F.col("feed") == feed) & is_successful)
