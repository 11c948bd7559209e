"""Synthetic DataFrames, texts and assertion helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "a b K İ 😀 \x00 é",
    "long " * 250_000,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "row_id",
    "id",
    "part",
    "place",
    "key",
    "value",
    "count",
    "origin",
    "found",
    "words",
    "score",
    "label",
    "number",
    "slots",
    "slot",
    "weight",
    "node",
    "set_id",
    "document",
    "a.b",
)

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni".split(),
    "lo": "lor mel fen dwy rhu gle".split(),
    "ру": "жи ра по ст ве мо".split(),
}


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data).repartition(num_partitions)


def documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    return table(
        spark, list(enumerate(texts)), "doc_id long, text string", num_partitions
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(c) for c in CONFLICTING_COLUMNS if c not in df.columns),
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def words(rng: random.Random, count: int, language: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_lines: int, language: str = "ka") -> str:
    return "\n".join(
        " ".join(words(rng, 15, language)).capitalize() + "." for _ in range(num_lines)
    )


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Assert that `actual` matches the DuckDB result on the columns that `sql` selects."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(sql)
        columns = expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows
    assert sorted(map(tuple, actual.select(*columns).collect())) == sorted(
        expected_rows
    )


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "InArrow", "InPandas", "ExistingRDD")
    )
