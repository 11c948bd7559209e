"""Access to an observatory network's tables, stored as `<folder>/<table>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.functions.clock import TimeLike
from magnetide.operators.samples import Readings, between
from magnetide.sources.models import get_current_models
from magnetide.sources.schemas import TABLE_SCHEMAS
from magnetide.storage import resolve_folder


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in a folder, e.g. `dataset["variometer"]`.

    Tables partitioned by `day` (the UTC date of `ts`) retain that column, which enables partition
    pruning for time range scans.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, source: DatasetSource) -> Dataset:
        """Open a folder, or return an existing dataset (e.g. one overlaid with products) as is."""
        return source if isinstance(source, Dataset) else cls(spark, source)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise ValueError(
                f"unknown table {table!r}; choose from {', '.join(TABLE_SCHEMAS)}"
            )
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )
        schema_columns = {
            column.split()[0] for column in TABLE_SCHEMAS[table].split(",")
        }
        df = (
            df.withColumn("day", F.col("day").cast("date"))
            if "day" in df.columns
            else df
        )
        return df.drop(*set(df.columns) - schema_columns - {"day"})

    def __contains__(self, table: str) -> bool:
        return f"{table}.parquet" in resolve_folder(self.spark, self.folder).names()

    def scan(
        self,
        table: str,
        columns: Sequence[str],
        start: TimeLike,
        end: TimeLike,
        *,
        closed: bool = False,
    ) -> DataFrame:
        """Read `columns` of a sensor table from `start` to `end`, including `end` only if `closed`."""
        return between(self[table], start, end, closed=closed).select(*columns)

    def readings(self) -> Readings:
        return Readings(self["stations"], self["archive_minutes"], self["variometer"])

    def models(self) -> DataFrame:
        """Return `station, a0, a1` for each station's current linear model."""
        return get_current_models(self["model_files"])


DatasetSource = Dataset | str
