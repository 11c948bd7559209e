from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from magnetide.llm import jaccard, queries
from magnetide.llm.components import find_connected_components
from magnetide.llm.jaccard import JaccardJoin
from magnetide.llm.set_relations import DeltaEncodedSets, probe_posting_lists
from magnetide.llm.shingles import iter_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    table,
    add_conflicting_columns,
    words,
)

SETS_STRATEGY = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=6)
ENTRY_STRATEGY = st.tuples(st.integers(0, 2), st.integers(20, 30), st.integers(0, 8))


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(texts, width, min_percent):
    sets = [shingles(text, width) for text in texts]
    adjacency = [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and 100 * len(a & b) >= min_percent * len(a | b)
        ]
        for i, a in enumerate(sets)
    ]
    component_ids = {}
    for start in range(len(sets)):
        stack = [start]
        while stack:
            if (i := stack.pop()) not in component_ids:
                component_ids[i] = start
                stack += adjacency[i]
    return [
        (i, len(sets[i]), component_ids[i], len(adjacency[i])) for i in range(len(sets))
    ]


def generate_near_duplicates(rng):
    """Generate star and chain clusters of edited texts, with many pairs near any threshold."""
    texts = []
    for size, count, chained in (
        (120, 90, False),
        (80, 40, True),
        (25, 30, True),
        (200, 3, False),
    ):
        base = words(rng, size)
        for _ in range(count):
            variant = list(base)
            for _ in range(rng.randint(0, 2)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
            texts.append(" ".join(variant))
            base = variant if chained else base
    texts += [" ".join(words(rng, rng.randint(1, 30))) for _ in range(40)]
    return rng.sample(texts, len(texts))


@given(st.lists(st.text("aAÉé \n", max_size=25), min_size=1), st.integers(1, 5))
@settings(deadline=None)
def test_shingle_encoding_preserves_intersection_sizes(texts, width):
    token_sets = [
        set(tokens.tolist()) for tokens in iter_shingle_sets(pa.array(texts), width)
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    result, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (token_sets, shingle_sets)
    )
    assert result == expected


@given(SETS_STRATEGY, SETS_STRATEGY)
@settings(deadline=None, max_examples=300)
def test_delta_encoded_distances_are_exact(left, right):
    def delta_encode(sets):
        arrays = [np.array(sorted(members), np.uint64) for members in sets]
        return DeltaEncodedSets.of(range(len(sets)), [1] * len(sets), arrays)

    result = [row.tolist() for row in delta_encode(left).distances(delta_encode(right))]
    assert result == [[len(a ^ b) for b in right] for a in left]


@given(st.lists(ENTRY_STRATEGY, min_size=1), st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_block_skipping_matches_length_and_position_filters(entries, hits):
    entries = sorted(entries)
    result = {
        pair
        for batch in probe_posting_lists(*np.array(entries).T, 80, hits)
        for pair in zip(*batch)
    }
    assert result == {
        (i, j)
        for i, (token, n, p) in enumerate(entries)
        for j, (other_token, m, q) in enumerate(entries)
        if token == other_token
        and m <= n
        and 180 * min(m, min(n - p, m - q) + hits - 1) >= 80 * (n + m)
    }


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 90, sketch_bits=12, block_load=8_000),
        JaccardJoin(5, 80, sketch_bits=2, family_meetings=10**9),
        JaccardJoin(1, 60, sketch_bits=14, family_meetings=0, block_load=3_000),
    ],
)
def test_links_and_components_match_brute_force(spark, join):
    texts = (
        generate_near_duplicates(random.Random(join.min_percent))
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a  B", "É", "é"]
    )
    result = collect_sorted_by_id(
        join.components(add_conflicting_columns(documents(spark, texts)))
    )
    assert list(map(tuple, result)) == brute_force_clusters(
        texts, join.shingle_words, join.min_percent
    )


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    counts = []
    original_block_pairs = jaccard._block_pairs

    def spy_block_pairs(blocks_df, num_partitions):
        counts.append(
            (blocks_df.count(), original_block_pairs(blocks_df, num_partitions).count())
        )
        return original_block_pairs(blocks_df, num_partitions)

    monkeypatch.setattr(jaccard, "_block_pairs", spy_block_pairs)
    base_words = words(random.Random(0), 150)
    suffix_lengths = np.arange(6000) % 40
    texts = [
        " ".join(base_words + [f"own{i}x{k}" for k in range(n)])
        for i, n in enumerate(suffix_lengths)
    ]
    join = JaccardJoin(sketch_bits=16, block_load=50_000)
    result = collect_sorted_by_id(join.components(documents(spark, texts)))
    adjacency = 100 * 146 >= 80 * (146 + suffix_lengths[:, None] + suffix_lengths)
    np.fill_diagonal(adjacency, False)
    assert [row.n_links for row in result] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in result] == [
        0 if n <= 36 else i for i, n in enumerate(suffix_lengths)
    ]
    # Only the few block pairs whose similarity bounds straddle the threshold are compared.
    ((num_blocks, num_pairs),) = counts
    assert num_blocks > 70 and num_pairs < 3 * num_blocks


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (None, "a"),
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (3, "b"),
        (None, "c"),
        (5, None),
        (6, ""),
    ]
    docs_df = add_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    deduped_df = JaccardJoin(sketch_bits=4).keep_one(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=rows.index) == [
        rows[1],
        *rows[4:],
    ]


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges_df = table(
        spark, [*zip(nodes, nodes[1:]), (70, 71), (72, 72)], "a long, b long"
    )
    assert dict(find_connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(1, 60), 0),
        71: 70,
    }


def test_jaccard_components_query_matches_reference_sql(spark, recorded):
    result_df = queries.jaccard_components(spark, recorded)
    assert_matches_sql(result_df, queries.JACCARD_COMPONENTS_SQL, recorded)
