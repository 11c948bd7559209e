"""Tests for the toxicity classifier. The toxic examples are synthetic."""

from __future__ import annotations

import random

import pytest

from magnetide.llm import queries
from magnetide.llm.sampling import TrainingSample
from magnetide.llm.toxicity import FtrlTrainer, ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
    add_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(rng, toxic):
    """Generate a text whose class depends only on the order of two words around a random token."""
    first, second = ("you", "turnip") if toxic else ("turnip", "you")
    return " ".join(
        [*words(rng, 20), first, f"w{rng.getrandbits(30)}", second, *words(rng, 9)]
    )


@pytest.fixture(scope="module")
def taught(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark, [example(rng, i % 4 == 0) for i in range(400)] + EDGE_CASE_TEXTS
    )
    labels = [(i, int(i % 4 == 0)) for i in range(406)] + [
        (1, None),
        (None, 1),
        (2, 0),
        (3, 7),
    ]
    return add_conflicting_columns(docs_df), add_conflicting_columns(
        table(spark, labels, LABELS_SCHEMA)
    )


def test_learns_skip_grams_and_detects_them_at_end_of_long_text(spark, taught):
    model = ToxicityModel.fit(*taught)
    rng = random.Random(1)
    test_texts = [example(rng, i % 2) for i in range(40)] + EDGE_CASE_TEXTS
    test_texts.append("calm " * 300_000 + "YOU, dear turnip!")
    rows = collect_sorted_by_id(
        model.score(add_conflicting_columns(documents(spark, test_texts)))
    )
    assert [row.predicted for row in rows] == [0, 1] * 20 + [0] * len(
        EDGE_CASE_TEXTS
    ) + [1]
    assert all(0 < row.score < 1 for row in rows)
    assert (
        len(model.weights)
        < len(ToxicityModel.fit(*taught, learner=FtrlTrainer(l1=0)).weights) / 5
    )


def test_all_scores_are_one_half_without_labels(spark, taught):
    docs_df, labels_df = taught
    model = ToxicityModel.fit(docs_df.limit(0), labels_df.limit(0))
    assert {row.score for row in model.score(docs_df).collect()} == {0.5}
    assert model.score(docs_df.limit(0)).count() == 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    texts = [generate_prose(rng, 1) for _ in range(200)] + ["copy"] * 200
    labels_df = table(
        spark, [(i, int(i < 100)) for i in range(400)], "doc_id long, label int"
    )

    def draw_sample(num_partitions, **limits):
        docs_df = documents(spark, texts, num_partitions)
        return TrainingSample(**limits).teach(
            lambda *sample: sample, docs_df, labels_df
        )

    sampled_texts, sampled_labels = draw_sample(1, max_rows=50)
    assert len(set(sampled_texts.to_pylist())) == 50
    assert sampled_labels == [
        int(texts.index(text) < 100) for text in sampled_texts.to_pylist()
    ]
    assert draw_sample(5, max_rows=50) == (sampled_texts, sampled_labels)
    byte_limited_texts, _ = draw_sample(3, max_bytes=1000)
    assert 800 < len("".join(byte_limited_texts.to_pylist())) <= 1000


def test_toxicity_query_is_accurate_on_held_out_documents(spark, recorded):
    labels_df = queries.read_table(spark, recorded, "labels")
    scored_df = (
        queries.toxicity_scores(spark, recorded)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = scored_df.toPandas().groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.7 and positive_rates[0] < 0.02
