"""Tokenize documents and split the token ids into pieces of bounded length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from magnetide.llm.words import (
    Words,
    lengths_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    iter_slices,
    sanitize_text,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
SLICES_PER_VOCABULARY = 40
WORDS_PER_CALL = 1_000
TRAILING_PUNCTUATION = ".,;:!?"
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{TRAILING_PUNCTUATION}]*$"
# Covers input that tokenizers handle differently: case, accents, digits, punctuation and whitespace.
PROBE_TEXT = "It's 42  ÉTÉ,\tcafé?!\nStraße (x_y). Ÿ"

EncodedDocs = Iterator[tuple[int | None, bytes]]


def _encode_texts(tokenizer: Tokenizer, parts: Iterator[pa.RecordBatch]) -> EncodedDocs:
    for batch in parts:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            token_ids = tokenizer.encode(text, add_special_tokens=False).ids
            yield doc_id, np.array(token_ids, TOKEN_ID_DTYPE).tobytes()


class _SplitTexts(NamedTuple):
    """Dictionary-encoded words, each split into lowercased plain letters and a remainder."""

    doc_ids: list[int | None]
    codes: np.ndarray
    bounds: np.ndarray
    letters: pa.Array
    rest: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _SplitTexts:
        words = Words.split(batch["text"])
        vocabulary = words.vocabulary.cast(pa.string())
        is_plain_word = pc.match_substring_regex(vocabulary, PLAIN_WORD_PATTERN)
        letters = pc.if_else(
            is_plain_word, pc.ascii_rtrim(vocabulary, TRAILING_PUNCTUATION), ""
        )
        data, offsets = to_bytes_and_offsets(vocabulary)
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(letters).to_numpy()
        remainders = (
            from_bytes_and_offsets(data, split_offsets)
            .take(np.arange(1, len(split_offsets), 2))
            .cast(pa.string())
        )
        codes = words.codes.astype(np.int32)
        return cls(
            batch["doc_id"].to_pylist(),
            codes,
            words.bounds,
            pc.utf8_lower(letters),
            remainders,
        )


def _encode_words(tokenizer: Tokenizer, parts: Iterator[pa.RecordBatch]) -> EncodedDocs:
    """Encode like `_encode_texts`, for tokenizers that lowercase and discard whitespace.

    These tokenizers encode words independently, so each distinct word is encoded once per group of
    slices. Only one group is held in memory at a time.
    """
    groups = batched(map(_SplitTexts.of, parts), SLICES_PER_VOCABULARY)
    return chain.from_iterable(map(partial(_encode_group, tokenizer), groups))


def _encode_group(tokenizer: Tokenizer, group: tuple[_SplitTexts, ...]) -> EncodedDocs:
    """Encode plain letters directly with the model, and the rest with the full pipeline."""
    model_tokenizer = Tokenizer(tokenizer.model)
    model_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    letter_ids = _encode_string_arrays(
        model_tokenizer, [texts.letters for texts in group]
    )
    remainder_ids = _encode_string_arrays(tokenizer, [texts.rest for texts in group])
    for texts, *id_arrays in zip(group, letter_ids, remainder_ids):
        token_ids = pc.binary_join_element_wise(
            *id_arrays, pa.scalar(b"", pa.large_binary())
        )
        data, offsets = to_bytes_and_offsets(token_ids.take(texts.codes))
        doc_ranges = pairwise(offsets[texts.bounds].tolist())
        yield from zip(texts.doc_ids, (data[start:end] for start, end in doc_ranges))


def _encode_string_arrays(
    tokenizer: Tokenizer, arrays: list[pa.Array]
) -> Iterator[pa.Array]:
    """Return the token ids of every string, as one binary array per input array."""
    dict_array = pa.chunked_array(arrays).dictionary_encode().combine_chunks()
    # Release the hash table's memory, which Arrow would keep and the tokenizer and NumPy can't use.
    pa.default_memory_pool().release_unused()
    id_chunks = [pa.array([], pa.large_binary())]
    for start in range(0, len(dict_array.dictionary), WORDS_PER_CALL):
        word_batch = dict_array.dictionary[start : start + WORDS_PER_CALL].to_numpy(
            zero_copy_only=False
        )
        encoding = tokenizer.encode(
            word_batch.tolist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(word_batch) + 1))
        token_ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        id_chunks.append(
            from_bytes_and_offsets(token_ids.tobytes(), offsets * token_ids.itemsize)
        )
    ids_by_code = pa.concat_arrays(id_chunks)
    codes = dict_array.indices
    array_ranges = pairwise(lengths_to_offsets(list(map(len, arrays))))
    return (ids_by_code.take(codes[start:end]) for start, end in array_ranges)


def tokenize_pieces(
    docs_df: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split sequences longer than `max_length`.

    Returns doc_id, piece, start, length and `ids` as little-endian unsigned 32-bit integers. A null
    or empty text produces only `eos_id`, duplicate rows each produce their own pieces, and an empty
    input produces none. `tokenizer_file` is read on the driver and broadcast to the executors.

    `by_word` produces the same ids many times faster. It requires a byte-level tokenizer that
    lowercases, discards whitespace and splits letters from punctuation; otherwise the job fails.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    encode = _encode_words if by_word else _encode_texts
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(encoded_docs: EncodedDocs) -> Iterator[tuple]:
        for doc_id, id_bytes in encoded_docs:
            id_bytes += eos_bytes
            for piece_index, start in enumerate(
                range(0, len(id_bytes) // itemsize, max_length)
            ):
                piece_bytes = id_bytes[
                    start * itemsize : (start + max_length) * itemsize
                ]
                yield doc_id, piece_index, start, len(
                    piece_bytes
                ) // itemsize, piece_bytes

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe_batches = [pa.record_batch({"doc_id": [0], "text": [PROBE_TEXT]})]
        if list(encode(tokenizer, probe_batches)) != list(
            _encode_texts(tokenizer, probe_batches)
        ):
            raise ValueError(f"{tokenizer_file} cannot be applied word by word")
        parts = (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_slices(batch["text"])
        )
        for rows in batched(split_into_pieces(encode(tokenizer, parts)), 500):
            yield pa.record_batch(list(map(list, zip(*rows))), PIECE_SCHEMA)

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_partition, from_arrow_schema(PIECE_SCHEMA))
