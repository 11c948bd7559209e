from __future__ import annotations

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from magnetide.llm import queries
from magnetide.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    plan_uses_python,
    table,
    add_conflicting_columns,
)


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1025])
def test_cycle_walking_produces_permutation(spark, count):
    positions = spark.range(count).select(permute(F.col("id"), count, seed=3)).collect()
    assert sorted(position for (position,) in positions) == list(range(count))


def test_shuffle_depends_on_seed_not_partitioning(spark):
    def get_positions(num_partitions, seed):
        sharded_df = assign_shards(
            documents(spark, ["same"] * 200, num_partitions), 4, seed
        )
        assert not plan_uses_python(sharded_df)
        return [row.slot * 4 + row.shard for row in collect_sorted_by_id(sharded_df)]

    baseline = get_positions(1, 0)
    assert baseline == get_positions(7, 0) != get_positions(1, 1)
    assert 70 < sum(a < b for a, b in zip(baseline, baseline[1:])) < 130


def test_edge_case_rows_get_unique_slots_and_preserve_columns(spark):
    rows = [(None, "a"), (None, None), (1, "b"), (1, "b"), *enumerate(EDGE_CASE_TEXTS)]
    docs_df = add_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    sharded_rows = assign_shards(docs_df, 3).collect()
    assert sorted(row.slot * 3 + row.shard for row in sharded_rows) == list(
        range(len(rows))
    )
    assert {(row["row"], row["a.b"], row["origin"]) for row in sharded_rows} == {
        ("extra",) * 3
    }
    assert assign_shards(docs_df.limit(0), 3).count() == 0


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(documents(spark, ["t"] * 50), 2), str(tmp_path / "out"))
    for shard in range(2):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(25))


def test_shard_query_assigns_every_document(spark, recorded):
    texts = (
        pq.read_table(f"{recorded}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(queries.shard_slots(spark, recorded))
    digests = [(len(text.encode()) + 1, zlib.crc32(text.encode())) for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == digests
    assert sorted(row.slot * 16 + row.shard for row in rows) == list(range(len(texts)))
