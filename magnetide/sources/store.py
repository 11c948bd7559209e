"""Upserts into plain partitioned Parquet tables.

An update rewrites only the affected partitions. The new data is first staged inside the table's
folder and recorded in a journal. If the update is interrupted, readers use the staged copy of those
partitions until the next writer completes it. Reads never modify the table.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from itertools import groupby, pairwise
from threading import RLock

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from magnetide.functions.clock import (
    HOUR,
    as_utc,
    to_utc_date,
    hour_of_day,
    to_utc_month,
    to_time_slot,
)
from magnetide.scratch import PARQUET_OPTIONS, materialize, write_scratch_parquet
from magnetide.sources.claims import claim_on
from magnetide.storage import resolve_folder

MAX_BATCH_FOLDERS = 60

_UPDATE_JOURNAL_FILE = "_update.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_locks: dict[str, RLock] = {}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key columns and partitioning. A row's key determines its partition.

    Writes shuffle rows into a few sorted files per partition. Set `clustered` to skip the shuffle
    when each task already holds rows for only a few partitions.
    """

    schema: str
    keys: Sequence[str]
    partition: str
    partition_of: Callable[[], Column]
    clustered: bool = False

    @classmethod
    def whole(cls, schema: str, keys: Sequence[str]) -> TableLayout:
        """Create a single-partition layout in which each task writes without a shuffle."""
        return cls(schema, keys, "part", lambda: F.lit(0), clustered=True)

    @classmethod
    def daily(cls, schema: str, time_col: str = "ts") -> TableLayout:
        return cls(schema, ("station", time_col), "day", lambda: to_utc_date(time_col))

    @classmethod
    def monthly(cls, schema: str, keys: Sequence[str], time_col: str) -> TableLayout:
        return cls(schema, keys, "month", lambda: to_utc_month(time_col))


@dataclass(frozen=True)
class MergeResult:
    """The result of an upsert. Each row has an `action`: "inserted", "updated" or "kept"."""

    rewritten: DataFrame
    untouched: Callable[[], DataFrame]

    def changed(self) -> DataFrame:
        return self.rewritten.filter(F.col("action") != "kept")

    def table(self) -> DataFrame:
        """Return the full table after the upsert."""
        return self.rewritten.unionByName(
            self.untouched().withColumn("action", F.lit("kept"))
        )


class ParquetTable:
    """A partitioned Parquet table that supports appends and upserts."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self._folder = resolve_folder(spark, path)
        self._lock = _locks.setdefault(self._folder.root, RLock())

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the exclusive write lock. Other threads block, and other processes are rejected.

        Every write acquires the lock itself. Use this to also cover reads that a write depends on.
        """
        with claim_on(self.spark, posixpath.dirname(self.path) or "."), self._lock:
            self._publish()
            yield

    def marks(self) -> dict:
        """Return the metadata committed with updates, such as the last `batch_id`."""
        return json.loads(self._folder.read_text(_UPDATE_JOURNAL_FILE) or "{}")

    def has_batch(self, batch_id: int) -> bool:
        return self.marks().get("batch_id", -1) >= batch_id

    def partitions(self) -> list[str]:
        """List partition values in ascending order. Hours, days and months use ISO format."""
        return sorted(set.union(*self._listing()[:2]))

    def partition_of(self) -> Column:
        """Return an expression for each row's partition value."""
        value = F.coalesce(
            self.layout.partition_of().cast("string"), F.lit(_NULL_PARTITION)
        )
        if (hourly := self.marks().get("hourly")) is None:
            return value
        is_hourly = (F.col("ts") >= as_utc(hourly["from"])) & ~to_time_slot(
            "ts", HOUR
        ).isin(hourly["but"])
        hour = F.lpad(hour_of_day("ts").cast("string"), 2, "0")
        return F.concat_ws("T", value, F.when(is_hourly, hour))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that `df` would be written to."""
        return {name for (name,) in df.select(self.partition_of()).distinct().collect()}

    def versions(self) -> dict[str, str]:
        """Return a fingerprint for each partition that changes on every write to it."""
        prefix = f"{self.layout.partition}="
        files = (path for path in self._folder.files() if path.startswith(prefix))
        return {
            folder.removeprefix(prefix): sha256("".join(paths).encode()).hexdigest()[
                :16
            ]
            for folder, paths in groupby(files, lambda path: path.split("/")[0])
        }

    def read(
        self, partitions: Iterable[str] | None = None, *, with_day: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given partitions.

        `with_day` adds the `day` column of a daily table. Filtering on it prunes partitions.
        """
        published, pending, staged_path = self._listing()
        if partitions is not None:
            published, pending = (
                requested := set(partitions)
            ) & published, requested & pending
        pending_df = self._conformed(self.spark.range(0).limit(0))
        if pending:
            pending_df = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/{staged_path}"
            )
            pending_df = pending_df.filter(self.partition_of().isin(pending))
        pending_df = (
            pending_df.withColumn("day", to_utc_date("ts")) if with_day else pending_df
        )
        if not published:
            return pending_df
        paths = [
            f"{self.path}/{self.layout.partition}={name}" for name in sorted(published)
        ]
        options = (
            {"basePath": self.path} if with_day else {"recursiveFileLookup": "true"}
        )
        df = self.spark.read.schema(self.schema).options(**options).parquet(*paths)
        df = df.withColumn("day", F.col("day").cast("date")) if with_day else df
        return df.unionByName(pending_df) if pending else df

    def read_from(self, start: str) -> DataFrame:
        """Read all partitions at or after the hour, day or month `start`.

        If `start` is an hour, the daily partition for the same date is also included.
        """
        return self.read(
            name for name in self.partitions() if name >= start or name == start[:10]
        )

    def split_by_hour(self, start_date: date) -> None:
        """Switch a daily table to hourly partitions from `start_date` onward.

        Updating a minute then rewrites only an hour of data. Hours that already contain rows remain
        in their daily partition.
        """
        with self.writing():
            if "hourly" not in (journal := self.marks()):
                existing_hours = (
                    self.read_from(str(start_date))
                    .select(to_time_slot("ts", HOUR))
                    .distinct()
                )
                hourly = {
                    "from": str(start_date),
                    "but": sorted(slot for (slot,) in existing_hours.collect()),
                }
                self._folder.write_text(
                    _UPDATE_JOURNAL_FILE, json.dumps({**journal, "hourly": hourly})
                )

    def append(self, rows: DataFrame) -> None:
        with self.writing():
            self._writer(rows).mode("append").parquet(self.path)

    def append_batch(self, rows: DataFrame, batch_id: int, affected: set[str]) -> None:
        """Append a micro-batch idempotently, in its own subfolders that a replay overwrites.

        Earlier batch folders are compacted when a partition has too many, and in partitions the
        stream has just moved past: those immediately before the `affected` partitions.
        """
        with self.writing():
            partitions = sorted({*self.partitions(), *affected})
            preceding = {
                prev for prev, name in pairwise(partitions) if name in affected
            } - affected
            to_compact = set()
            for name in preceding | affected:
                folder = resolve_folder(
                    self.spark, f"{self.path}/{self.layout.partition}={name}"
                )
                batches = [
                    entry for entry in folder.names() if entry.startswith("batch=")
                ]
                max_batches = 1 if name in preceding else MAX_BATCH_FOLDERS
                if len(batches) > max_batches and f"batch={batch_id}" not in batches:
                    to_compact.add(name)
            if to_compact:
                self.replace(self.read(to_compact).hint("rebalance"), to_compact)
            self._writer(rows, batch=batch_id).mode("overwrite").parquet(self.path)

    def upsert(
        self,
        changes: DataFrame,
        *,
        insert: bool = True,
        insert_only: Sequence[str] = (),
        skip_if_null: Sequence[str] = (),
        **marks: object,
    ) -> MergeResult:
        """Upsert `changes`, which must have unique keys and may have any of the other columns.

        Matched rows are updated with the supplied columns, except for `insert_only` columns and
        nulls in `skip_if_null` columns. Unmatched rows are inserted with nulls for missing columns,
        unless `insert` is false. `changes` is evaluated twice, so materialize it if expensive.
        """
        keys = list(self.layout.keys)
        update_cols = [
            name
            for name in self.schema.names
            if name in changes.columns and name not in keys
        ]
        changes = changes.select(*keys, *update_cols)
        in_target = F.col("is_stored").isNotNull()
        in_source = F.col("is_given").isNotNull()

        def merge_column(name: str) -> Column:
            if name in skip_if_null:
                return F.coalesce(f"new_{name}", name)
            use_source = ~in_target if name in insert_only else in_source
            return F.when(use_source, F.col(f"new_{name}")).otherwise(F.col(name))

        source = changes.withColumnsRenamed(
            {name: f"new_{name}" for name in update_cols}
        )
        action = (
            F.when(~in_source, "kept").when(in_target, "updated").otherwise("inserted")
        )
        with self.writing():
            affected = self.partitions_of(changes)
            merged = (
                self.read(affected)
                .withColumn("is_stored", F.lit(True))
                .join(
                    source.withColumn("is_given", F.lit(True)),
                    keys,
                    "full" if insert else "left",
                )
                .withColumns({name: merge_column(name) for name in update_cols})
                .select(*self.schema.names, action.alias("action"))
            )
            rewritten = self.replace(merged, affected, **marks) if affected else merged
        return MergeResult(
            rewritten, lambda: self.read(set(self.partitions()) - affected)
        )

    def fold(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> None:
        """Merge a micro-batch exactly once, even if it is replayed after a restart.

        `combine` receives the union of the new `rows` and the existing rows of the affected
        partitions, and returns the new contents of those partitions.
        """
        with self.writing():
            if self.has_batch(batch_id):
                return
            rows = materialize(self._conformed(rows), "micro-batch")
            if affected := self.partitions_of(rows):
                combined = combine(self.read(affected).unionByName(rows))
                self.replace(combined, affected, batch_id=batch_id)

    def replace(
        self, rows: DataFrame, partitions: Iterable[str] | None = None, **marks: object
    ) -> DataFrame:
        """Atomically overwrite `partitions` with `rows` and commit the `marks` metadata.

        Returns the materialized rows, read from the staged copy.
        """
        with self.writing():
            extra_cols = [
                name for name in rows.columns if name not in self.schema.names
            ]
            rows = self._conformed(rows, *extra_cols)
            staged_path = write_scratch_parquet(rows, "update", f"{self.path}/_staged")
            rows = self.spark.read.schema(rows.schema).parquet(staged_path)
            update = {
                "staged": staged_path.removeprefix(f"{self.path}/"),
                "replaces": sorted(
                    self.partitions_of(rows) if partitions is None else partitions
                ),
            }
            self._folder.write_text(
                _UPDATE_JOURNAL_FILE, json.dumps({**self.marks(), **marks, **update})
            )
            self._publish()
        return rows

    def _listing(self) -> tuple[set[str], set[str], str | None]:
        """Return the published partitions, the pending (staged) partitions and the staging path."""
        prefix = f"{self.layout.partition}="
        with self._lock:
            journal = self.marks()
            names = self._folder.names()
        pending = set(journal.get("replaces", ()))
        existing = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return existing - pending, pending, journal.get("staged")

    def _publish(self) -> None:
        journal = self.marks()
        if staged_path := journal.pop("staged", None):
            staged_df = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/{staged_path}"
            )
            self._writer(staged_df).mode("overwrite").parquet(self.path)
            self._folder.write_text(
                _UPDATE_JOURNAL_FILE, json.dumps({**journal, "replaces": []})
            )

    def _conformed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast `rows` to the table schema, with nulls for missing columns, then `extra_cols`."""
        input_cols = set(rows.columns)
        cast_exprs = (
            f"CAST({f'`{field.name}`' if field.name in input_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        )
        return rows.selectExpr(*cast_exprs, *extra_cols)

    def _writer(self, rows: DataFrame, **subpartitions: int) -> DataFrameWriter:
        """Build a writer that splits large partitions and uses dynamic partition overwrite."""
        partition_col = self.layout.partition
        literals = (F.lit(value).alias(name) for name, value in subpartitions.items())
        partition_expr = self.partition_of().alias(partition_col)
        rows = self._conformed(rows).select("*", partition_expr, *literals)
        if not self.layout.clustered:
            sort_cols = (partition_col, *subpartitions, *self.layout.keys)
            rows = rows.hint("rebalance", partition_col).sortWithinPartitions(
                *sort_cols
            )
        writer = rows.write.options(**PARQUET_OPTIONS).partitionBy(
            partition_col, *subpartitions
        )
        return writer.option("partitionOverwriteMode", "dynamic")
