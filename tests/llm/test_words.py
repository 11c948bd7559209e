from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from magnetide.llm.words import Words, iter_slices

TEXTS_STRATEGY = st.lists(st.text("ab \n\t é😀", max_size=12), max_size=8)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_regex(texts):
    words = Words.split(pa.array(["before", *texts], pa.string())[1:])
    tokens = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    tokens_per_text = [tokens[start:end] for start, end in pairwise(words.bounds)]
    assert tokens_per_text == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@given(TEXTS_STRATEGY, st.integers(0, 30))
@settings(deadline=None)
def test_slices_cover_every_text_once(texts, limit):
    slices = iter_slices(pa.array(texts, pa.string()), limit)
    assert [text for batch_slice in slices for text in texts[batch_slice]] == texts
