from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from magnetide.llm import queries
from magnetide.llm.mixing import mix_sources, word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, table, add_conflicting_columns

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def test_redistributes_excess_budget_from_exhausted_sources(spark):
    sizes = {"B": 10, "a": 100, "é": 600, None: 290}
    rows = [
        (i, source, 10) for source, size in sizes.items() for i in range(size // 10)
    ]
    mix = mix_sources(
        table(spark, rows, SIZED_DOCS_SCHEMA), F.col("size"), (5, 2, 1), 1.5, 2
    )
    targets = {"B": 20, "a": 200, "é": 700, None: 580}
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        targets
    )
    assert dict(mix.stream().groupBy("source").sum("size").collect()) == targets


def test_stream_is_proportional_at_every_offset_and_deterministic(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice("aabc"), rng.randint(1, 9)) for i in range(400)]

    def collect_stream(num_partitions):
        mix = mix_sources(
            table(spark, rows, SIZED_DOCS_SCHEMA, num_partitions),
            F.col("size"),
            {"a": 3, "b": 1},
            0.9,
            2,
        )
        return sorted(mix.stream().collect(), key=lambda row: row.mix_offset)

    size_by_source = Counter()
    result = collect_stream(1)
    for row in result:
        assert row.mix_offset == size_by_source.total()
        size_by_source[row.source] += row.size
        assert abs(size_by_source["a"] / 3 - size_by_source["b"]) <= 9
    assert 0 <= 0.9 * sum(size for *_, size in rows) - size_by_source.total() < 9
    assert size_by_source["c"] == 0 and {row.epoch for row in result} == {0, 1}
    assert result == collect_stream(5)


def test_summary_includes_all_edge_case_rows(spark):
    rows = (
        [(None, None, text) for text in EDGE_CASE_TEXTS]
        + [(1, "s", "a b")] * 2
        + [(2, "none", "")]
    )
    docs_df = add_conflicting_columns(
        table(spark, rows, "doc_id long, source string, text string")
    )
    result = mix_sources(docs_df, word_count("text"), [1], 5.0, 2).summary().collect()
    assert sorted(row.taken for row in result) == [0, 0, 0, 0, 2, 4, 4, 12, 500_000]
    assert {row["weight"] for row in result} == {"extra"}
    assert mix_sources(docs_df.limit(0), word_count("text"), [1]).stream().count() == 0


def test_source_mix_query_meets_targets_within_one_document(spark, recorded):
    result_df = queries.source_mix(spark, recorded).toPandas()
    assert (result_df["taken"] <= 2 * result_df["size"]).all()
    sources_df = result_df.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert sources_df["target"].sum() == pytest.approx(1.5 * result_df["size"].sum())
    assert (
        (sources_df["taken"] - sources_df["target"]).abs() <= sources_df["size"]
    ).all()
