"""Quality filtering: remove lines that fail a rule, then assess documents by how much was removed."""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from magnetide.llm.words import (
    Words,
    annotate_documents,
    lengths_to_offsets,
    is_any_of,
    offsets_to_segment_ids,
    to_bytes_and_offsets,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"
SENTENCE_MARK_PATTERN = r"[.!?…。！？؟।]"
SENTENCE_END_PATTERN = r"[.!?:;…。！？؟।][\"'”’»)\]]*\s*$"
MENU_SEPARATOR_PATTERN = r"\||\s[»›>·•/]\s"
REPEAT_NGRAM_SIZE = 3

# Phrases that identify a short line as web page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("punctuation", "navigation", "boilerplate")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
QUALITY_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in COUNT_COLUMNS),
        *((f"n_{rule}_lines", pa.int64()) for rule in LINE_RULES),
        ("lost_share", pa.float64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("clean_text", pa.string()),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality rules and their thresholds.

    A non-blank line is removed if it fails any of three rules:

    - Punctuation: it lacks terminal punctuation (unless it is long and contains sentence
      punctuation), it has more than `max_marks_per_word` symbols and exclamation marks per word,
      or it is long and mostly uppercase.
    - Navigation: two or more separators split it into entries averaging at most
      `menu_entry_words` words.
    - Boilerplate: it duplicates an earlier line, or it is short and contains a `boilerplate` phrase.

    A line is short if it has at most `short_line_words` words. A document is rejected if it has
    fewer than `min_words` words, if more than `max_repeat_percent` of its words are in repeated
    trigrams, or if the removed lines contain more than `max_lost_share` of its word characters.
    """

    short_line_words: int = 20
    max_marks_per_word: float = 0.5
    menu_entry_words: int = 4
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.5

    def failures(
        self, lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray
    ) -> dict:
        """Map each rule name to a boolean mask of the `lines` that fail it."""
        is_short = n_words <= self.short_line_words
        is_prose = _matches_regex(lines, SENTENCE_END_PATTERN) | (
            ~is_short & _matches_regex(lines, SENTENCE_MARK_PATTERN)
        )
        n_marks = _count_bytes(lines, SYMBOLS + b"!")
        has_excess_marks = n_marks > np.maximum(self.max_marks_per_word * n_words, 1)
        n_uppercase = _count_bytes(lines, ascii_uppercase.encode())
        is_long_uppercase = ~is_short & (
            n_uppercase > _count_bytes(lines, ascii_lowercase.encode())
        )
        n_entries = (
            pc.count_substring_regex(lines, MENU_SEPARATOR_PATTERN).to_numpy() + 1
        )
        boilerplate_pattern = "|".join(map(re.escape, self.boilerplate))
        has_boilerplate = (
            _matches_regex(lines, f"(?i){boilerplate_pattern}")
            if boilerplate_pattern
            else False
        )
        failures = {
            "punctuation": ~is_prose | has_excess_marks | is_long_uppercase,
            "navigation": (n_entries > 2)
            & (n_words - n_entries < self.menu_entry_words * n_entries),
            "boilerplate": is_duplicate | (is_short & has_boilerplate),
        }
        return {rule: failed & (n_words > 0) for rule, failed in failures.items()}

    def assess(self, texts: pa.Array) -> dict:
        """Compute the `QUALITY_SCHEMA` columns for each text."""
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        line_offsets = lengths_to_offsets(
            pc.list_value_length(lines_by_text).to_numpy()
        )
        words = Words.split(lines)
        word_offsets = words.bounds[line_offsets]
        words_per_line = np.diff(words.bounds)
        word_lengths = pc.utf8_length(
            words.vocabulary.cast(pa.large_string())
        ).to_numpy()
        chars_per_line = segment_sums(word_lengths[words.codes], words.bounds)
        is_duplicate = _flag_duplicate_lines(lines, line_offsets) & (words_per_line > 0)
        failures = self.failures(lines, words_per_line, is_duplicate)
        is_removed = np.logical_or.reduce(list(failures.values()))

        def sum_per_text(line_values: np.ndarray) -> np.ndarray:
            return segment_sums(line_values, line_offsets)

        n_words = np.diff(word_offsets)
        word_chars = sum_per_text(chars_per_line)
        n_repeat_words = segment_sums(
            _flag_repeated_ngrams(words, word_offsets), word_offsets
        )
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        base_failed = (n_words < self.min_words) | is_repetitive
        lost_share = sum_per_text(chars_per_line * is_removed) / np.maximum(
            word_chars, 1
        )
        clean_lines = pa.ListArray.from_arrays(
            lengths_to_offsets(sum_per_text(~is_removed)),
            lines.filter(~is_removed).cast(pa.string()),
        )
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": _count_bytes(texts, SYMBOLS),
            "n_dup_lines": sum_per_text(is_duplicate),
            "n_repeat_words": n_repeat_words,
            **{
                f"n_{rule}_lines": sum_per_text(failed)
                for rule, failed in failures.items()
            },
            "lost_share": lost_share,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= self.max_lost_share),
            "clean_text": pc.binary_join(clean_lines, "\n"),
        }


def _matches_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(texts)
    return segment_sums(is_any_of(data, target_bytes), offsets)


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes, with one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            offsets_to_segment_ids(offsets) * len(lines) + _dictionary_encode(lines),
            return_index=True,
        )[1]
    ] = False
    return is_duplicate


def _flag_repeated_ngrams(words: Words, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once within the same text."""
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(
        text_ids[: 1 - REPEAT_NGRAM_SIZE] == text_ids[REPEAT_NGRAM_SIZE - 1 :]
    )
    ngram_ids = text_ids[starts]
    for shift in range(REPEAT_NGRAM_SIZE):
        ngram_ids = _dictionary_encode(
            ngram_ids * len(words.vocabulary) + words.codes[starts + shift]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(text_ids), bool)
    for shift in range(REPEAT_NGRAM_SIZE):
        in_repeated_ngram[repeated_starts + shift] = True
    return in_repeated_ngram


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add the `QUALITY_SCHEMA` columns: `clean_text`, the `kept` flag and the underlying metrics.

    Lines are split on line feeds and words on ASCII whitespace. Counts are computed on the full
    original text. Text with no failing lines is returned unchanged. Null or empty text has no
    words, gets an empty `clean_text` and is rejected as too short. Rows are assessed independently,
    so duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    return annotate_documents(docs, text_col, QUALITY_SCHEMA, lambda: rules.assess)
