"""License detection by exact phrase matching and an exact containment join against templates.

A text block matches a notice template when it contains at least a given percentage of the
template's distinct words. The join uses prefix filtering: with words sorted by ascending corpus
frequency, any match must share a word with the template's short prefix, so only prefixes are
indexed. Length and positional filters prune candidates before the overlap is computed. None of the
filters produces false negatives.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from magnetide.scratch import materialize

Notices = Sequence[tuple[str, str]]

# Lowercase letters, digits and non-ASCII characters. Faster in Java than the negated class.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
LICENSE_PHRASES: Notices = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, template) pairs. Each template is a key sentence from the license's standard notice.
LICENSE_TEMPLATES: Notices = (
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    (
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def _split_words(text_col: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _tokenize_notices(notices: Notices) -> list[tuple[str, list[str]]]:
    to_lower = str.maketrans(ascii_uppercase, ascii_lowercase)
    tokenized = [
        (label, re.findall(WORD_PATTERN, text.translate(to_lower)))
        for label, text in notices
    ]
    if not tokenized or not all(words for _, words in tokenized):
        raise ValueError(
            "there must be phrases and templates, each with at least one word"
        )
    return tokenized


def scan_licenses(
    docs: DataFrame,
    templates: Notices = LICENSE_TEMPLATES,
    phrases: Notices = LICENSE_PHRASES,
    containment_percent: int = 90,
) -> DataFrame:
    """Detect license phrases and notices in the full text of each document.

    Matching is ASCII case-insensitive, and positions are zero-based word offsets. Blocks are twice
    as long as the longest template and overlap by half, so every notice is fully contained in one
    block regardless of line wrapping. Returns one row per input row, with:

    - `doc_id` and `n_words`;
    - `phrases`: the start and label of every phrase match;
    - `notices`: the start, template index, label and containment of every matching block;
    - `labels`: the distinct labels, sorted;
    - `score`: the maximum containment, 1 if a phrase matched, or 0 if nothing matched.

    Null or empty text yields no words and no matches. Rows with a null or duplicate doc_id are
    scanned like any other row. Empty input returns an empty DataFrame.
    """
    if not 0 < containment_percent <= 100:
        raise ValueError("containment_percent must be above 0 and at most 100")
    tokenized_templates = _tokenize_notices(templates)
    sorted_vocab = _sort_by_frequency(
        docs, {word for _, words in tokenized_templates for word in words}
    )
    prefix_index = _build_prefix_index(
        tokenized_templates, sorted_vocab, containment_percent
    )
    indexed_words = sorted({sorted_vocab[entry["token"] - 1] for entry in prefix_index})
    stride = max(len(words) for _, words in tokenized_templates)

    words = F.col("words")
    scanned_df = docs.select("doc_id", _split_words("text").alias("words")).select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        _find_phrase_positions(words, _tokenize_notices(phrases)).alias("phrases"),
        _blocks(words, sorted_vocab, indexed_words, stride).alias("blocks"),
    )
    scanned_df = materialize(scanned_df, "license-blocks")

    matches_df = _match_templates(
        scanned_df.select("row_id", F.inline("blocks")), prefix_index
    )
    notice = F.struct("start", "template", "label", "containment")
    notices_df = matches_df.groupBy("row_id").agg(
        F.array_sort(F.collect_list(notice)).alias("notices")
    )
    labels = F.array_sort(F.array_union("phrases.label", "notices.label"))
    score = F.greatest(
        F.array_max("notices.containment"), (F.size("phrases") > 0).cast("double")
    )
    return (
        scanned_df.join(notices_df, "row_id", "left")
        .select(
            "doc_id",
            "n_words",
            "phrases",
            F.coalesce("notices", F.array()).alias("notices"),
        )
        .withColumns({"labels": labels, "score": score})
    )


def _sort_by_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency.

    Other words are ignored because they cannot contribute to an overlap.
    """
    words_df = docs.select(F.explode(_split_words("text")).alias("word"))
    counts = dict(
        words_df.filter(F.col("word").isin(*vocabulary))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    templates: list[tuple[str, list[str]]],
    sorted_vocab: list[str],
    containment_percent: int,
) -> list[dict]:
    """Build an inverted index with one entry per prefix token of each template.

    Tokens are one-based positions in `sorted_vocab`.
    """
    word_to_token = {word: position for position, word in enumerate(sorted_vocab, 1)}
    prefix_index = []
    for template_id, (label, words) in enumerate(templates):
        tokens = sorted({word_to_token[word] for word in words})
        min_overlap = -(-len(tokens) * containment_percent // 100)
        template = {
            "template": template_id,
            "label": label,
            "wanted": tokens,
            "required": min_overlap,
        }
        prefix_index += [
            {**template, "token": token}
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    return prefix_index


def _find_phrase_positions(
    words: Column, phrases: list[tuple[str, list[str]]]
) -> Column:
    def find_matches(label: str, phrase: list[str]) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda pos: (words[pos] == phrase[0])
            & (F.slice(words, pos + 1, len(phrase)) == F.lit(phrase)),
        )
        label_col = F.lit(label).alias("label")
        matches = F.transform(
            starts, lambda pos: F.struct(pos.alias("start"), label_col)
        )
        return F.when(F.array_contains(words, phrase[0]), matches).otherwise(F.array())

    return F.array_sort(
        F.concat(*(find_matches(label, phrase) for label, phrase in phrases))
    )


def _blocks(
    words: Column, sorted_vocab: list[str], indexed_words: list[str], stride: int
) -> Column:
    """Return the start and sorted tokens of each block that contains a template prefix word."""
    vocabulary = F.lit(sorted_vocab)
    prefix_words = F.lit(indexed_words)

    def slice_block(start: Column) -> Column:
        return F.slice(words, start + 1, 2 * stride)

    def encode_block(start: Column) -> Column:
        vocab_words = F.array_intersect(vocabulary, slice_block(start))
        tokens = F.transform(
            vocab_words, lambda word: F.array_position(vocabulary, word).cast("int")
        )
        return F.array_sort(tokens)

    starts = F.sequence(
        F.lit(0), F.greatest(F.size(words) - stride - 1, F.lit(0)), F.lit(stride)
    )
    return F.when(
        F.arrays_overlap(words, prefix_words),
        F.transform(
            F.filter(
                starts, lambda start: F.arrays_overlap(slice_block(start), prefix_words)
            ),
            lambda start: F.struct(
                start.alias("start"), encode_block(start).alias("tokens")
            ),
        ),
    )


def _create_literal_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def _match_templates(blocks_df: DataFrame, prefix_index: list[dict]) -> DataFrame:
    """Return the (block, template) pairs that meet the containment threshold.

    Pairs are deduplicated by keeping only the match on their rarest shared token.
    """
    n_tokens = F.size("tokens")
    min_overlap = F.col("required")
    global_min_overlap = min(entry["required"] for entry in prefix_index)
    prefix = F.slice(
        "tokens", 1, F.greatest(n_tokens - global_min_overlap + 1, F.lit(0))
    )
    length_filter = n_tokens >= min_overlap
    positional_filter = n_tokens - F.col("position") >= min_overlap
    return (
        blocks_df.select("*", F.posexplode(prefix).alias("position", "token"))
        .join(
            F.broadcast(_create_literal_df(blocks_df.sparkSession, prefix_index)),
            "token",
        )
        .filter(length_filter & positional_filter)
        .withColumn("shared", F.array_intersect("tokens", "wanted"))
        .filter(
            (F.size("shared") >= min_overlap)
            & (F.array_min("shared") == F.col("token"))
        )
        .withColumn("containment", F.size("shared") / F.size("wanted"))
    )
