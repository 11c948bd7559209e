from __future__ import annotations

import os
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from magnetide.llm import queries
from magnetide.llm.packing import assemble_sequences, pack_pieces, plan_slots
from magnetide.llm.tokens import _encode_texts, _encode_words, tokenize_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table, add_conflicting_columns

WORD_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
BYTE_TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_TOKENIZER = Tokenizer.from_file(WORD_TOKENIZER_PATH)
FRAGMENTS = [*"aJIÉßÞ×Σ.,!'s7 \n ́̌̇\x00", "<|endoftext|>", "<|ENDOFTEXT|>"]


def expected_chunks(tokenizer, text, chunk_size):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    chunks = [
        ids[start : start + chunk_size] for start in range(0, len(ids), chunk_size)
    ]
    return [
        (i, i * chunk_size, len(chunk), struct.pack(f"<{len(chunk)}I", *chunk))
        for i, chunk in enumerate(chunks)
    ]


def sequence_fill_levels(placements, capacity):
    """Validate (sequence, offset, length) placements and return the sorted sequence lengths."""
    fill_levels = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == fill_levels[sequence] <= capacity - length
        fill_levels[sequence] += length
    return sorted(fill_levels.values())


@given(st.lists(st.integers(1, 20), max_size=80))
@settings(deadline=None, max_examples=300)
def test_plan_matches_naive_best_fit_decreasing(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        best_fit = max((used for used in bins if used + length <= 20), default=0)
        if best_fit:
            bins.remove(best_fit)
        bins.append(best_fit + length)
    placements = [
        (run.first_sequence + sequence, run.offset + slot * run.length, run.length)
        for run in plan_slots(Counter(lengths), 20)
        for n in range(run.end_rank - run.first_rank)
        for sequence, slot in [divmod(n, run.per_sequence)]
    ]
    assert sequence_fill_levels(placements, 20) == sorted(bins)


def test_plan_size_is_bounded_for_large_piece_counts():
    assert len(plan_slots({n: 10**12 // n + n for n in range(1, 4097)}, 4096)) < 20_000


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    batches = [batch[:1], batch[1:]]
    assert list(_encode_words(WORD_TOKENIZER, batches)) == list(
        _encode_texts(WORD_TOKENIZER, batches)
    )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(PythonException, match="word by word"):
        tokenize_pieces(
            documents(spark, ["a"]), BYTE_TOKENIZER_PATH, 8, 1, by_word=True
        ).collect()


@pytest.mark.parametrize(
    "file, by_word", [(WORD_TOKENIZER_PATH, True), (BYTE_TOKENIZER_PATH, False)]
)
def test_sequences_contain_all_pieces_of_edge_case_rows(spark, file, by_word):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "twice"),
        (9, "twice"),
        (10, "a " * 999),
    ]
    docs_df = add_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    pieces_df = tokenize_pieces(docs_df, file, 1000, 1, by_word)
    result = Counter(
        (
            entry.doc_id,
            entry.piece,
            bytes(row.ids[4 * entry.offset :][: 4 * entry.length]),
        )
        for row in assemble_sequences(
            pack_pieces(add_conflicting_columns(pieces_df), 1000)
        ).collect()
        for entry in row.pieces
    )
    tokenizer = Tokenizer.from_file(file)
    assert result == Counter(
        (doc_id, n, ids)
        for doc_id, text in rows
        for n, *_, ids in expected_chunks(tokenizer, text, 1000)
    )


def test_packing_handles_invalid_lengths_and_empty_input(spark):
    rows = [(1, 0, length) for length in (None, 0, 5, 4)]
    pieces_df = table(spark, rows, "doc_id long, piece int, length int")
    offset_by_length = {
        row.length: row.offset for row in pack_pieces(pieces_df, 4).collect()
    }
    assert offset_by_length == {None: None, 0: None, 5: None, 4: 0}
    assert queries.build_standard_packing(documents(spark, [])).count() == 0


def test_packed_pieces_query_packs_corpus_efficiently(spark, recorded):
    result = queries.packed_pieces(spark, recorded).collect()
    assert sorted(row[:5] for row in result) == sorted(
        (doc["doc_id"], *metadata, zlib.crc32(ids))
        for doc in pq.read_table(f"{recorded}/documents.parquet").to_pylist()
        for *metadata, ids in expected_chunks(WORD_TOKENIZER, doc["text"], 4096)
    )
    fill_levels = sequence_fill_levels(
        [(row.sequence_id, row.offset, row.length) for row in result], 4096
    )
    assert len(fill_levels) <= 1.01 * sum(fill_levels) / 4096 + 1
