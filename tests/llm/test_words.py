"""Test vectorised word splitting and hashing against a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import ascii_lower, words_of
from tillhouse.llm.batches import bounded_slices
from tillhouse.llm.words import ALPHANUMERIC, TokenizedTexts, merge_spans

TEXTS = st.lists(
    st.none() | st.text("aaaaaaAZ09É語\0\x1c\xa0 \t\n\x0b,_", max_size=60), max_size=6
)


def split(tokenized):
    words = [word.decode() for word in tokenized.spellings().to_pylist()]
    return [
        words[start:end] for start, end in zip(tokenized.first, tokenized.first[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    array = pa.array(texts, pa.string())
    assert split(TokenizedTexts(array)) == list(map(words_of, texts))
    alphanumeric = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert split(TokenizedTexts(array, ALPHANUMERIC, lower=True)) == alphanumeric


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(
        pa.array(
            [
                *texts,
                "a" * 8 + "b" * 8 + "c" * 8,
                "a" * 8 + "c" * 8 + "b" * 8,
                "a a\0 \0a",
            ]
        )
    )
    pairs = set(zip(tokenized.spellings().to_pylist(), tokenized.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_merges_overlapping_but_not_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 3, 10]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5], [5, 10])


def test_oversized_item_gets_its_own_slice():
    assert list(bounded_slices(np.array([2, 3, 9, 1, 0]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
