"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the schema of `docs`. Columns other than doc_id, text, lang, source and n_chars
pass through unchanged, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.llm.jaccard import JaccardJoin
from magnetide.llm.mixing import word_count
from magnetide.llm.quality import apply_quality_rules
from magnetide.llm.queries import (
    read_table,
    predict_standard_languages,
    build_standard_mix,
    build_standard_packing,
)
from magnetide.scratch import materialize


def _with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row, nested in `document` to avoid column name collisions."""
    return docs.select(F.struct("*").alias("document"), *columns)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language, including null texts and texts without letters.

    A null `lang` does not cause rejection. Duplicate rows are either all kept or all dropped.
    """
    predictions = predict_standard_languages(
        _with_document_struct(docs, "doc_id", "text", "lang")
    )
    return predictions.filter(~F.col("rejected")).select("document.*")


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are short, repetitive or lose too much text.

    Null and empty texts count as short. `n_chars` is recomputed from the cleaned text.
    """
    valid_docs = apply_quality_rules(_with_document_struct(docs, "text")).filter("kept")
    cleaned = F.col("document").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField("n_chars", F.length("clean_text").cast("long"))
    return valid_docs.select(cleaned.alias("document")).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest doc_id, per cluster of near-duplicate documents.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    """
    return JaccardJoin(shingle_words=5, min_percent=80).keep_one(docs)


def resample_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document zero, one or two times.

    A null `source` is treated as a separate source.
    """
    nested_docs = _with_document_struct(docs, "doc_id", "source")
    return (
        build_standard_mix(nested_docs, word_count("document.text"))
        .stream()
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and offset.

    A document sampled twice is packed twice.
    """
    return build_standard_packing(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", resample_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
