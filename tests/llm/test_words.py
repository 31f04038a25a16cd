"""Test that word and n-gram hashes are equal exactly when their inputs are equal."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitboard.llm.words import hash_ngrams, hash_words
from tests.llm.texts import words_of


@settings(deadline=None)
@given(
    st.lists(st.text("aaaaab\x00é \n\xa0", max_size=80), min_size=1), st.integers(1, 4)
)
def test_hashes_match_ngrams_one_to_one(texts, ngram_size):
    word_hashes, offsets = hash_words(pa.array(texts))
    ngrams = [
        tuple(words[max(0, end - ngram_size) : end])
        for words in map(words_of, texts)
        for end in range(1, len(words) + 1)
    ]
    ngram_hashes = hash_ngrams(word_hashes, offsets, ngram_size).tolist()
    assert (
        len(set(zip(ngrams, ngram_hashes, strict=True)))
        == len(set(ngrams))
        == len(set(ngram_hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["x" * index + "y" + "x" * (99 - index) for index in range(100)]
    assert len(set(hash_words(pa.array(words))[0])) == 100
