from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from magnetide.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_is_applied_and_preserves_clean_documents(spark):
    rng = random.Random(0)
    langs = ["ka", "lo"] * 20
    rows = [
        (i, generate_prose(rng, 8, lang), lang, f"s{i % 3}", 0)
        for i, lang in enumerate(langs)
    ]
    rows += [
        (40, generate_prose(rng, 8) + "\nHome | News | Contact", None, None, None),
        (41, rows[0][1], "ka", "s0", 0),
        (42, rows[1][1] + " Mel lor.", "lo", "s1", 0),
        (43, generate_prose(rng, 8).replace(" ", " | "), "ka", "s0", 0),
        (44, "これは知らない言語の文章です。", None, "s0", 0),
        rows[2],
        *((45 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs_df = add_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df.collect())
    identified, cleaned, deduped, mixed, packed = (
        Counter(row.doc_id for row in output) for output in stage_outputs
    )

    assert set(identified) >= set(range(44)) and not set(identified) & {44, 45, 46, 47}
    assert set(cleaned) == set(range(43))
    assert all(
        "|" not in row.text and row.n_chars == len(row.text) for row in stage_outputs[1]
    )
    assert deduped == Counter(range(41))
    assert max(mixed.values()) == 2 and 58 <= mixed.total() <= 62
    assert {
        (row["score"], row["document"], row["a.b"]) for row in stage_outputs[3]
    } == {("extra",) * 3}
    assert packed == mixed


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
