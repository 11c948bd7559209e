from __future__ import annotations

import random

import pytest

from magnetide.llm import queries
from magnetide.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    plan_uses_python,
    table,
    add_conflicting_columns,
)


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_filters_do_not_drop_matching_blocks(spark, percent):
    rng = random.Random(percent)
    letters = "abcdefghijklmnop"
    weights = range(16, 0, -1)
    templates = [
        (f"t{size}", " ".join(rng.sample(letters[:12], size)))
        for size in (1, 3, 4, 6, 8)
    ]
    texts = [
        " ".join(rng.choices(letters, weights, k=rng.randint(0, 60)))
        for _ in range(120)
    ]
    result_df = scan_licenses(
        documents(spark, texts), templates, containment_percent=percent
    )
    assert not plan_uses_python(result_df)
    for row, text in zip(collect_sorted_by_id(result_df), texts, strict=True):
        words = text.split()
        candidates = [
            (
                start,
                template_index,
                label,
                len(template_words & set(words[start : start + 16]))
                / len(template_words),
            )
            for start in range(0, max(len(words) - 8, 1), 8)
            for template_index, (label, template) in enumerate(templates)
            for template_words in [set(template.split())]
        ]
        assert list(map(tuple, row.notices)) == [
            c for c in candidates if 100 * c[3] >= percent
        ]


def test_detects_phrases_and_line_wrapped_notices_at_any_offset(spark):
    texts = [
        "filler " * 30_000 + "Released under\nthe MIT\nLicense.",
        "CC-BY cc by; ALL RIGHTS RESERVED. cc",
        "general public, but no license",
        "all rights reserved",
    ]
    result = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [row.labels for row in result] == [["mit"], ["cc-by", "reserved"], [], []]
    assert [row.score for row in result] == [1, 1, 0, 0]
    assert [phrase.start for phrase in result[1].phrases] == [0, 2, 4]


def test_scans_edge_case_rows_independently(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "cc by"), (0, "cc by"), (0, "cc by")]
    docs_df = add_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    result = sorted(
        (row.n_words, len(row.phrases)) for row in scan_licenses(docs_df).collect()
    )
    assert result == [(0, 0)] * 3 + [(1, 0)] + [(2, 1)] * 3 + [(5, 0), (250_000, 0)]
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_license_labels_query_matches_reference_sql(spark, recorded):
    result_df = queries.license_labels(spark, recorded)
    assert_matches_sql(result_df, queries.LICENSE_PHRASES_SQL, recorded)
    label_pairs = (
        result_df.filter("labels != ''")
        .select("base_labels", "labels")
        .distinct()
        .collect()
    )
    assert (
        all(base_labels in labels for base_labels, labels in label_pairs)
        and ("", "apache-2.0") in label_pairs
    )
