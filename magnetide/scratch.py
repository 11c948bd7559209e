"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several downstream steps are materialized there once. This truncates their
lineage, gives the planner accurate size statistics, and protects them against executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from magnetide.storage import resolve_folder

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# zstd compresses time series to about half the size of the default codec. Small row groups limit
# memory usage in tasks that have several files open.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

_scoped_scratch_paths: ContextVar[list[tuple] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_dir()


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="magnetide-")


def _new_scratch_path(
    spark: SparkSession, label: str, parent_dir: str | None = None
) -> str:
    path = f"{parent_dir or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    if (scratch_paths := _scoped_scratch_paths.get()) is not None:
        scratch_paths.append((spark, path))
    return path


def new_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named folder in the checkpoint directory."""
    path = _new_scratch_path(spark, label)
    resolve_folder(spark, path).create()
    return path


def write_scratch_parquet(
    rows: DataFrame, label: str, parent_dir: str | None = None
) -> str:
    """Write `rows` as Parquet under `parent_dir` or the checkpoint directory; return the new path."""
    path = _new_scratch_path(rows.sparkSession, label, parent_dir)
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return path


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly write `rows` to the checkpoint directory and read them back.

    If given, `spark` performs the read, which detaches a micro-batch from its streaming session.
    """
    return (
        (spark or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(write_scratch_parquet(rows, label))
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within this context when it exits successfully.

    They are retained on failure because they are needed to recover an interrupted table update.
    """
    scratch_paths: list[tuple] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
    for spark, path in scratch_paths:
        try:
            folder = resolve_folder(spark, path)
            with suppress(FileNotFoundError):
                folder.filesystem.delete_dir(folder.root)
        except (OSError, ValueError) as error:
            # Only warn: the work succeeded, and Spark supports some filesystems that PyArrow does not.
            logger.warning("%s was not removed: %s", path, error)


def materialize_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute(), label)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
