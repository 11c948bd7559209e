"""Word shingle sets and a global rarest-first ordering of shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from magnetide.llm.words import (
    Words,
    combine,
    offsets_to_segment_ids,
    iter_slices,
    sanitize_text,
)

HASH_BITS = 58
MAX_SHINGLE_LENGTH = (1 << 64 - HASH_BITS) - 1
CELLS_PER_SEGMENT = 1 << 12
LEVELS_PER_DOUBLING = 2000
# At or above this level, a shingle's posting list may be too large to process in a single task.
HIGH_FREQUENCY_LEVEL = 8 * LEVELS_PER_DOUBLING


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `shingle_size` words as sorted 64-bit tokens.

    Only ASCII letters are lowercased. A shorter text yields a single shingle, and a text with no
    words yields an empty set. A token encodes the shingle's length followed by a 58-bit hash, so
    that long shingles, which tend to be rare, sort first.
    """
    for text_slice in iter_slices(texts):
        words = Words.split(pc.ascii_lower(texts[text_slice]))
        word_counts = np.diff(words.bounds)
        # Pad each text with empty words so that a short text still fills one shingle.
        starts = words.bounds + np.arange(len(words.bounds)) * shingle_size
        positions = (
            np.arange(len(words.codes))
            + offsets_to_segment_ids(words.bounds) * shingle_size
        )
        word_hashes, word_lengths = np.zeros((2, starts[-1] + shingle_size), np.uint64)
        word_hashes[positions] = words.hashes()
        word_lengths[positions] = pc.binary_length(words.vocabulary).to_numpy()[
            words.codes
        ]

        shingle_hashes, shingle_lengths = np.zeros((2, starts[-1]), np.uint64)
        for shift in range(shingle_size):
            shingle_hashes = combine(
                shingle_hashes, word_hashes[shift : shift - shingle_size]
            )
            shingle_lengths += word_lengths[shift : shift - shingle_size]
        tokens = (
            MAX_SHINGLE_LENGTH - np.minimum(shingle_lengths, MAX_SHINGLE_LENGTH)
        ) << HASH_BITS | shingle_hashes >> 64 - HASH_BITS
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        for start, count in zip(starts.tolist(), shingle_counts.tolist()):
            sorted_tokens = np.sort(tokens[start : start + count])
            yield np.concatenate(
                [
                    sorted_tokens[:1],
                    sorted_tokens[1:][sorted_tokens[1:] != sorted_tokens[:-1]],
                ]
            )


def _hash_buckets(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    return (tokens >> HASH_BITS - 32 & n_buckets - 1).view(np.int64)


def build_frequency_sketch(
    docs_df: DataFrame, shingle_size: int, bucket_bits: int
) -> np.ndarray:
    """Count shingles in 2^`bucket_bits` hash buckets and return each count's excess over the median.

    Values are log-scaled and take two bytes per bucket, regardless of corpus size.
    """
    n_buckets = 1 << bucket_bits
    shape = -1, min(n_buckets, CELLS_PER_SEGMENT)
    schema = "segment long, counts binary"

    def compress_counts(counts: np.ndarray) -> bytes:
        return pa.compress(counts, "zstd", asbytes=True)

    def decompress_counts(compressed: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(compressed, 4 * shape[1], "zstd"), np.uint32)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.uint32)
        for batch in batches:
            for tokens in iter_shingle_sets(batch["text"], shingle_size):
                np.add.at(counts, _hash_buckets(tokens, n_buckets), np.uint32(1))
        segments = counts.reshape(shape)
        if (nonzero_segments := np.flatnonzero(segments.any(axis=1))).size:
            compressed = [
                compress_counts(segments[segment]) for segment in nonzero_segments
            ]
            yield pa.record_batch({"segment": nonzero_segments, "counts": compressed})

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            decompress_counts(compressed)
            for batch in batches
            for compressed in batch["counts"].to_pylist()
        )
        total = sum(partial_counts, np.zeros(shape[1], np.int64))
        counts = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        yield pa.record_batch(
            {"segment": [key[0].as_py()], "counts": [compress_counts(counts)]}
        )

    partial_counts_df = docs_df.select(sanitize_text("text").alias("text")).mapInArrow(
        count_shingles, schema
    )
    totals = np.zeros(n_buckets, np.float32)
    for segment, counts in (
        partial_counts_df.groupBy("segment")
        .applyInArrow(merge_counts, schema)
        .collect()
    ):
        totals.reshape(shape)[segment] = decompress_counts(counts)
    totals -= np.median(totals) - 1
    np.log2(totals.clip(1, out=totals), out=totals)
    return (totals * LEVELS_PER_DOUBLING).astype(np.uint16)


def select_rarest_tokens(
    tokens: np.ndarray, sketch: np.ndarray, count: int
) -> tuple[np.ndarray, int]:
    """Return the `count` rarest tokens of a sorted set, and how many are not high-frequency.

    `sketch` is the result of `build_frequency_sketch`.
    """
    levels = sketch[_hash_buckets(tokens, len(sketch))]
    rarest_indices = np.argsort(levels, kind="stable")[:count]
    return tokens[rarest_indices], int(
        np.searchsorted(levels[rarest_indices], HIGH_FREQUENCY_LEVEL)
    )
