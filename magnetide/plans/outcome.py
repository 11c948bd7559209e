"""Result type for batch jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output `rows` and its run `report`, which is also saved alongside the products."""

    rows: DataFrame
    report: DataFrame
