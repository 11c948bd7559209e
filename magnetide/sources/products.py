"""Catalog of the product tables, models and reports that jobs write for a station network."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.scratch import run_concurrently, new_folder
from magnetide.sources import schemas
from magnetide.sources.claims import FolderLease, claim_on
from magnetide.sources.dataset import Dataset
from magnetide.sources.files import write_folder
from magnetide.sources.models import get_current_models, read_model_folder
from magnetide.sources.store import TableLayout, ParquetTable
from magnetide.storage import resolve_folder

logger = logging.getLogger(__name__)

RUNS_PER_PARTITION = 10_000
TABLE_LAYOUTS = {
    "stations": TableLayout.whole(schemas.STATIONS, ("station",)),
    "archive_minutes": TableLayout.monthly(
        schemas.ARCHIVE_MINUTES, ("station", "ts"), "ts"
    ),
    "disturbance_store": TableLayout.daily(schemas.DISTURBANCE_STORE),
    "k_store": TableLayout.monthly(
        schemas.K_STORE, ("station", "time_calc"), "time_calc"
    ),
    "sr_runs": TableLayout.monthly(schemas.SR_RUNS, ("run_id",), "run_time"),
    "sr_curves": TableLayout(
        schemas.SR_CURVES,
        ("run_id", "minute_of_day"),
        "run_block",
        lambda: F.floor(F.col("run_id") / RUNS_PER_PARTITION),
        clustered=True,
    ),
}
CURVE_TABLES = ("sr_runs", "sr_curves")
K_TABLES = ("k_store", *CURVE_TABLES)
MODEL_TABLE = "model_files"


class ProductCatalog:
    """Writable product tables (`products["k_store"]`), saved models and job reports.

    Table names match those of a `Dataset`, so the same folder can be opened as one for queries.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.models_folder = f"{folder}/models"

    @classmethod
    def copy_of(cls, dataset: Dataset, *tables: str) -> ProductCatalog:
        """Create a catalog in the scratch folder with a copy of `tables`, for a dry run."""
        products = cls(dataset.spark, new_folder(dataset.spark, "products"))
        products.load(dataset, tables)
        return products

    def __getitem__(self, table: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/{table}.parquet", TABLE_LAYOUTS[table]
        )

    def load(self, dataset: Dataset, tables: Iterable[str]) -> None:
        """Populate empty product tables from a dataset, and restore its model files if listed."""

        def load_table(table: str) -> None:
            if table == MODEL_TABLE:
                write_folder(dataset[table], self.models_folder)
            elif self[table].partitions():
                raise FileExistsError(f"{self[table].path} already has rows")
            else:
                self[table].append(dataset[table])

        run_concurrently(self.spark, *(partial(load_table, table) for table in tables))

    def take_over(self, dataset: Dataset, tables: Iterable[str]) -> None:
        """Copy any `tables` that exist only in the dataset, so jobs merge into the full data."""
        for table in tables:
            if table == MODEL_TABLE and table in dataset:
                missing_files = dataset[table].join(
                    self.model_files(), "file_path", "left_anti"
                )
                write_folder(missing_files, self.models_folder)
            elif table in dataset and not self[table].partitions():
                self[table].replace(dataset[table].drop("day"))

    def over(self, dataset: Dataset) -> Dataset:
        """Return an overlay that reads job output from this catalog and falls back to `dataset`."""
        return _OverlayDataset(dataset.spark, dataset.folder, self)

    def claimed(self) -> FolderLease:
        """Return a lease on the folder. While it is held, writes from other processes fail."""
        return claim_on(self.spark, self.folder)

    def model_files(self) -> DataFrame:
        if resolve_folder(self.spark, self.models_folder).names():
            return read_model_folder(self.spark, self.models_folder)
        return self.spark.createDataFrame([], schemas.MODEL_FILES).limit(0)

    def models(self) -> DataFrame:
        """Return `station, a0, a1` from the latest model file currently saved for each station."""
        return get_current_models(self.model_files())

    def report(self, job_name: str, df: DataFrame) -> DataFrame:
        """Write a job report under `reports/<job_name>/` and return the persisted copy."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/reports/{job_name}/run={run_id}"
        df.write.parquet(path)
        logger.info("the report of %s is in %s", job_name, path)
        return self.spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class _OverlayDataset(Dataset):
    products: ProductCatalog

    def __getitem__(self, table: str) -> DataFrame:
        if table == MODEL_TABLE:
            overlay_df = self.products.model_files()
            if table not in self:
                return overlay_df
            base_df = (
                super()
                .__getitem__(table)
                .join(overlay_df, ["station", "file_path"], "anti")
            )
            return overlay_df.unionByName(base_df)
        if table in TABLE_LAYOUTS and (
            self.products[table].partitions() or table not in self
        ):
            return self.products[table].read(
                with_day=TABLE_LAYOUTS[table].partition == "day"
            )
        return super().__getitem__(table)
