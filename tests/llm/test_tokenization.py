"""Test that per-word encoding matches full-text encoding by the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitboard.llm.arrays import to_binary_column, to_ragged_bytes
from pitboard.llm.piece_cache import PieceCache
from pitboard.llm.tokenization import WordEncoder, resolve_vocabulary_path
from tests.llm.texts import generate_prose

FRAGMENTS = [*"aZs1'., \n\t\xa0　́éΣ你🙂\x1c", "  ", " the", "'ll", "<|endoftext|>"]


@cache
def library(file_name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(file_name: str, text: str | None) -> list[int]:
    return library(file_name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(file_name):
    encoder = WordEncoder(
        Path(resolve_vocabulary_path(file_name)).read_text(encoding="utf-8")
    )
    assert encoder.by_word

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_reference(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [row.tolist() for row in np.split(token_ids, offsets[1:-1])]
        assert actual == [reference_token_ids(file_name, text) for text in texts]

    assert_matches_reference()
    for text in (
        generate_prose(1, 5_000, "abcdeéßΣ你"),
        generate_prose(2, 5_000, "abcdefghİ"),
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            file_name, text
        )


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        Path(resolve_vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordEncoder(json.dumps(config))
    text = "One, two. Three"
    assert not encoder.by_word
    expected = Tokenizer.from_str(json.dumps(config)).encode(text).ids
    assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_piece_cache_encodes_correctly_and_respects_capacity():
    def encode_as_byte_ids(pieces):
        data, offsets = to_ragged_bytes(pieces)
        return to_binary_column(data.astype("<u4"), offsets)

    piece_cache = PieceCache(encode_as_byte_ids, capacity=10)
    for start in range(0, 60, 7):
        pieces = [str(number).encode() for number in range(start, 2 * start + 3)] * 2
        assert bytes(piece_cache.encode(pa.array(pieces))[0].tolist()) == b"".join(
            pieces
        )
        assert len(piece_cache) <= 10
