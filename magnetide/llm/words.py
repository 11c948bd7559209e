"""Word splitting and array utilities for operators that process Arrow batches on executors."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from magnetide.llm.ordering import unique_column_name

WHITESPACE = b" \t\n\v\f\r"
SPACE_AND_PUNCTUATION = bytes(range(33)) + punctuation.encode()

# Intermediate arrays are tens of times larger than the text, so batches are processed in slices.
SLICE_BYTES = 1 << 20


def sanitize_text(text_col: str | Column) -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    column = F.col(text_col) if isinstance(text_col, str) else text_col
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their len(texts) + 1 offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from `data` and `offsets`; the inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_any_of(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` bytes, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(
                end_offsets, end_offsets[start] + target_bytes, side="right"
            )
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text i is `codes[bounds[i]:bounds[i + 1]]` in `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts into non-empty words on any of the ASCII `separators`."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_separator = is_any_of(data, separators)
        can_start = np.append(True, is_separator)
        can_end = np.append(is_separator, True)
        can_start[text_offsets] = can_end[text_offsets] = True
        starts = np.flatnonzero(can_start[:-1] & ~is_separator)
        ends = np.flatnonzero(can_end[1:] & ~is_separator) + 1
        words = from_bytes_and_offsets(
            data.translate(None, separators), lengths_to_offsets(ends - starts)
        )
        dict_array = words.dictionary_encode()
        codes = dict_array.indices.to_numpy().astype(np.int64)
        return cls(dict_array.dictionary, codes, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across batches and processes."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.codes]


def annotate_documents(
    docs_df: DataFrame,
    text_col: str,
    output_schema: pa.Schema,
    make_annotator: Callable[[], Callable[[pa.Array], Mapping]],
) -> DataFrame:
    """Add the columns in `output_schema` to every row, without a shuffle.

    Each task calls `make_annotator` once to get a function that maps a slice of texts to output
    values keyed by column name.
    """

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotate = make_annotator()
        for texts in batches:
            for text_slice in iter_slices(texts):
                yield pa.RecordBatch.from_pydict(
                    annotate(texts[text_slice]), output_schema
                ).to_struct_array()

    # Mark as nondeterministic so that filtering on an output column doesn't run the UDF twice.
    annotate_udf = F.arrow_udf(
        annotate_batches, from_arrow_schema(output_schema)
    ).asNondeterministic()
    result_col = unique_column_name(docs_df, "found")
    return (
        docs_df.withColumn(result_col, annotate_udf(sanitize_text(text_col)))
        .withColumns({name: F.col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )
