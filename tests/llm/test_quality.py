from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from magnetide.llm import queries
from magnetide.llm.quality import COUNT_COLUMNS, QualityRules, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    generate_prose,
    add_conflicting_columns,
)

CLEAN_TEXT = generate_prose(random.Random(0), 6)
FRAGMENT_STRATEGY = st.sampled_from(["a ", "é ", "a\n", "\n", "#", "\r"])


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(st.lists(FRAGMENT_STRATEGY).map("".join), min_size=1))
@settings(deadline=None, max_examples=300)
def test_counts_match_reference_implementation(texts):
    result = QualityRules().assess(pa.array(texts))
    assert list(zip(*(result[name] for name in COUNT_COLUMNS))) == list(
        map(expected_counts, texts)
    )


# The boilerplate and corrupted lines are synthetic.
@pytest.mark.parametrize(
    "line, rule",
    [
        ("a heading without an end", "punctuation"),
        ("buy$$$ now%%% really###.", "punctuation"),
        (" ".join(f"LOUD{i}" for i in range(25)) + ".", "punctuation"),
        ("Home | About us | Contact.", "navigation"),
        ("Shop » Garden » Spades.", "navigation"),
        ("This site uses Cookies.", "boilerplate"),
        (CLEAN_TEXT.split("\n")[0], "boilerplate"),
    ],
)
def test_removes_failing_line_and_keeps_document(line, rule):
    result = QualityRules().assess(pa.array([f"{CLEAN_TEXT}\n{line}"]))
    assert result[f"n_{rule}_lines"][0] == 1
    assert result["kept"][0] and result["clean_text"][0].as_py() == CLEAN_TEXT


def test_rejects_edge_cases_and_heavily_filtered_documents(spark):
    nav_text = "\n".join(f"Home | Page {i} | Topic {i} | Next{i}" for i in range(40))
    texts = [CLEAN_TEXT, CLEAN_TEXT, f"{CLEAN_TEXT}\n{nav_text}", *EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(documents(spark, texts))
    rows = collect_sorted_by_id(apply_quality_rules(docs_df))
    assert [row.kept for row in rows] == [True, True] + [False] * 7
    assert [row.clean_text for row in rows[:5]] == [
        CLEAN_TEXT,
        CLEAN_TEXT,
        CLEAN_TEXT,
        "",
        "",
    ]
    assert not rows[2].base_failed and rows[0]["found"] == "extra"
    assert apply_quality_rules(docs_df.limit(0)).count() == 0


def test_quality_query_matches_sql_and_labels(spark, recorded):
    result_df = queries.quality_verdicts(spark, recorded)
    assert_matches_sql(result_df, queries.QUALITY_COUNTS_SQL, recorded)
    labeled_pdf = result_df.join(
        queries.read_table(spark, recorded, "labels"), "doc_id"
    ).toPandas()
    keep_rates = labeled_pdf[labeled_pdf.n_words >= 50].groupby("quality").kept.mean()
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05
