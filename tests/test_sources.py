"""Round-trip, idempotency and recovery tests for tables, files, exports and the SQL database."""

from __future__ import annotations

import sys
from pathlib import Path
from subprocess import PIPE, Popen
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from magnetide.queries.downloads import EXPORT_CSV_SQL, EXPORT_IAGA_TEXT_SQL
from magnetide.scratch import (
    CHECKPOINT_SETTING,
    new_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from magnetide.sources.claims import FolderLockedError
from magnetide.sources.dataset import Dataset
from magnetide.sources.files import read_folder, write_folder
from magnetide.sources.products import ProductCatalog
from magnetide.sources.store import ParquetTable
from tests.compare import assert_frames_equal, to_pandas
from tests.made_up import CUTOVER, DAY, HOUR, to_spark_df
from tests.stops import InjectedFailure, inject_failure


def minutes(spark, days: list[int], **columns):
    rows = {"station": "AAA", "ts": [CUTOVER + day * DAY for day in days], **columns}
    return to_spark_df(spark, "disturbance_store", rows).select(*rows)


@pytest.fixture
def store(spark, tmp_path) -> ParquetTable:
    table = ProductCatalog(spark, str(tmp_path))["disturbance_store"]
    table.append(minutes(spark, [0, 1], e_avg=[1.0, 2.0], sq=[5.0, 6.0]))
    return table


def collect_disturbance_values(df, *extra_columns: str) -> list:
    return df.orderBy("ts").select("e_avg", "sq", *extra_columns).collect()


def test_upsert_updates_only_supplied_columns_and_affected_partitions(spark, store):
    files_before = sorted(Path(store.path, "day=2026-01-01").iterdir())
    merge = store.upsert(minutes(spark, [1, 2], e_avg=[None, 9.0]))
    expected = [(1, 5, "kept"), (None, 6, "updated"), (9, None, "inserted")]
    assert collect_disturbance_values(merge.table(), "action") == expected
    assert_frames_equal(store.read(), merge.table().drop("action"))
    assert sorted(Path(store.path, "day=2026-01-01").iterdir()) == files_before


def test_upsert_supports_update_only_mode_and_insert_only_columns(spark, store):
    changes = minutes(spark, [1, 2], e_avg=[8.0, 9.0], sq=[0.0, 0.0])
    store.upsert(changes.drop("sq"), insert=False)
    assert collect_disturbance_values(store.read()) == [(1, 5), (8, 6)]
    store.upsert(changes, insert_only=["sq"])
    assert collect_disturbance_values(store.read()) == [(1, 5), (8, 6), (9, 0)]


def test_interrupted_upsert_reads_consistently_and_is_completed_by_next_write(
    spark, store, tmp_path
):
    with inject_failure(ParquetTable, "_writer"), pytest.raises(
        InjectedFailure
    ), scratch_scope():
        store.upsert(minutes(spark, [1], e_avg=[7.0]))
    for partition_file in Path(store.path, "day=2026-01-02").iterdir():
        partition_file.unlink()
    paths_before = sorted(tmp_path.rglob("*"))
    assert collect_disturbance_values(
        ProductCatalog(spark, str(tmp_path))["disturbance_store"].read()
    ) == [(1, 5), (7, 6)]
    assert sorted(tmp_path.rglob("*")) == paths_before and any(
        Path(store.path).glob("_staged/*/*.parquet")
    )
    store.upsert(minutes(spark, [0], e_avg=[3.0]))
    assert collect_disturbance_values(spark.read.parquet(store.path)) == [
        (3, 5),
        (7, 6),
    ]


def test_cross_process_lock_allows_reads_and_rejects_writes_until_released(
    spark, store, tmp_path
):
    lock_script = (
        "import sys; from magnetide.sources.claims import claim_on\n"
        "with claim_on(None, sys.argv[1]): print(flush=True); sys.stdin.read()"
    )
    command = [sys.executable, "-c", lock_script, f"file:{tmp_path}"]
    with Popen(
        command, stdin=PIPE, stdout=PIPE, cwd=Path(__file__).parents[1]
    ) as writer:
        writer.stdout.readline()
        with pytest.raises(FolderLockedError, match=f"process {writer.pid} "):
            store.upsert(minutes(spark, [1], e_avg=[7.0]))
        assert collect_disturbance_values(store.read()) == [(1, 5), (2, 6)]
        writer.kill()
    store.upsert(minutes(spark, [1], e_avg=[7.0]))
    assert collect_disturbance_values(store.read()) == [(1, 5), (7, 6)]


def test_hourly_partitioning_preserves_rows_and_day_column(spark, store, tmp_path):
    store.append(minutes(spark, [1.5], e_avg=[4.0]))
    store.split_by_hour(CUTOVER.date())
    store.upsert(minutes(spark, [1, 1.25], e_avg=[8.0, 9.0]))
    assert store.partitions() == ["2026-01-01", "2026-01-02", "2026-01-02T06"]
    for df in (
        store.read(with_day=True),
        Dataset(spark, str(tmp_path))["disturbance_store"],
    ):
        assert collect_disturbance_values(df.where("day = '2026-01-02'")) == [
            (8, 6),
            (9, None),
            (4, None),
        ]
    assert collect_disturbance_values(store.read_from("2026-01-02T06"))[-2:] == [
        (9, None),
        (4, None),
    ]


def test_micro_batch_replay_is_idempotent(spark, store):
    def sum_by_key(df):
        return df.groupBy("station", "ts").agg(F.sum("e_avg").alias("e_avg"))

    for batch_id in (0, 0, 1):
        store.fold(minutes(spark, [1], e_avg=[10.0]), sum_by_key, batch_id)
    assert collect_disturbance_values(store.read()) == [(1, 5), (22, None)]


def test_dataset_reads_products_with_partition_pruning(spark, store, tmp_path):
    data = Dataset(spark, str(tmp_path))
    assert_frames_equal(data["disturbance_store"].drop("day"), store.read())
    for pruned_file in Path(store.path, "day=2026-01-01").glob("*.parquet"):
        pruned_file.write_text("deliberately not Parquet")
    second_day = data.scan("disturbance_store", ["e_avg"], "2026-01-02", "2026-01-03")
    assert second_day.collect() == [(2,)]


def test_scratch_directories_are_retained_only_on_failure(spark):
    with scratch_scope():
        finished_dir = new_folder(spark, "finished")
    with pytest.raises(InjectedFailure), scratch_scope():
        failed_dir = new_folder(spark, "failed")
        raise InjectedFailure
    assert Path(failed_dir).is_dir() and not Path(finished_dir).exists()
    assert failed_dir.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_special_paths_round_trip_without_path_traversal(spark, tmp_path):
    paths = ["a b+c.min", "_x/.y", "../up", "/root", "x//y", "50%2F:é[1]*", "day=1/z"]
    rows = [(path, f"é\r\n{path}") for path in paths]
    files = spark.createDataFrame(rows, ["file_path", "file_text"])
    write_folder(files, f"file:{tmp_path}/my files")
    assert_frames_equal(
        read_folder(spark, f"{tmp_path}/my files").drop("landed_at"), files
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["my files"]
