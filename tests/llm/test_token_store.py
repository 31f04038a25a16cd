"""Test the minimal perfect hash and token store write/read round trips."""

from __future__ import annotations

import itertools
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitboard.llm.corpus import read_documents
from pitboard.llm.perfect_hash import get_bucket_indices, find_pilots, get_slot_indices
from pitboard.llm.queries import stored_tokens
from pitboard.llm.token_store import TokenStore
from pitboard.llm.tokenization import DocumentTokenizer, resolve_vocabulary_path
from tests.llm.test_tokenization import reference_token_ids
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, generate_prose, unpack_token_ids

VOCABULARY = "word_bpe_49k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(0, 30_000),
    *(generate_prose(n, n % 9) for n in range(700)),
]

# Listed in the token store's sort order.
ROWS = [
    (None, "no id"),
    (-5, "a"),
    (-5, "a"),
    (-5, "b"),
    *zip(itertools.count(0, 3), TEXTS),
]


def expected_token_ids(text):
    return [*reference_token_ids(VOCABULARY, text), 2]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer(spark, resolve_vocabulary_path(VOCABULARY), end_id=2)


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "new folder")
    TokenStore.write(corpus(spark, reversed(ROWS)), tokenizer, path, shards=3)
    return path


@pytest.mark.parametrize("keys", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(keys):
    rng = np.random.default_rng(keys)
    bucket_hashes, slot_hashes = rng.integers(0, 2**64, (2, keys), np.uint64)
    pilots = find_pilots(bucket_hashes, slot_hashes)[
        get_bucket_indices(bucket_hashes, keys)
    ]
    assert sorted(get_slot_indices(pilots, slot_hashes, keys)) == list(range(keys))


def test_shards_contain_raw_token_ids_in_key_order(folder):
    shards = [
        np.fromfile(Path(folder, name), "<u2")
        for name, _ in TokenStore.open(folder).shards
    ]
    assert len(shards) == 3
    assert np.concatenate(shards).tolist() == [
        token_id for _, text in ROWS for token_id in expected_token_ids(text)
    ]


def test_point_lookup_by_key(folder):
    store = TokenStore.open(folder)
    assert len(store.parts) > 1
    for doc_id, text in [ROWS[0], *ROWS[4:]]:
        assert store.get(doc_id).tolist() == expected_token_ids(text)
    assert store.get(-5, occurrence=2).tolist() == expected_token_ids("b")
    assert all(store.get(doc_id) is None for doc_id in range(1, 600, 3))


def test_bulk_lookup(spark, folder):
    store = TokenStore.open(folder)
    result_df = store.lookup(store.keys(spark), F.col("occurrence"))
    rows = sorted(result_df.collect(), key=lambda row: row.start)
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == [
        (key, expected_token_ids(text)) for key, text in ROWS
    ]
    matched_rows = store.lookup(
        corpus(spark, [(key, None) for key in (1, 90, 300, 300, 303)])
    ).collect()
    assert sorted((row.doc_id, unpack_token_ids(row.ids)) for row in matched_rows) == [
        (key, expected_token_ids(dict(ROWS)[key])) for key in (90, 300, 300, 303)
    ]


def test_skewed_keys_span_shards_and_preserve_order(spark, tokenizer, tmp_path):
    texts = sorted(generate_prose(seed, 8) for seed in range(120))
    expected_rows = [
        (doc_id, occurrence, text)
        for doc_id, row_count in [(None, 120), (1, 2), (2, 120), (3, 1)]
        for occurrence, text in enumerate(texts[:row_count])
    ]
    docs_df = corpus(
        spark, [(doc_id, text) for doc_id, _, text in reversed(expected_rows)]
    )
    store = TokenStore.write(docs_df, tokenizer, str(tmp_path), shards=6)
    shard_sizes = [(tmp_path / name).stat().st_size for name, _ in store.shards]
    assert len(shard_sizes) == 6 and max(shard_sizes) < sum(shard_sizes) / 4
    assert store.keys(spark).count() == len(expected_rows)
    for doc_id, occurrence, text in expected_rows:
        assert store.get(doc_id, occurrence).tolist() == expected_token_ids(text)


def test_write_fails_if_store_exists(spark, tokenizer, folder):
    with pytest.raises(FileExistsError):
        TokenStore.write(corpus(spark, []), tokenizer, folder)


def test_empty_store_returns_no_results(spark, tokenizer, tmp_path):
    store = TokenStore.write(corpus(spark, []), tokenizer, str(tmp_path))
    assert store.get(1) is None
    assert (
        store.keys(spark).collect()
        == store.lookup(corpus(spark, [(1, "")])).collect()
        == []
    )


def test_stores_token_ids_wider_than_16_bits(spark, tmp_path):
    tokenizer = DocumentTokenizer(
        spark, resolve_vocabulary_path(VOCABULARY), end_id=100_000
    )
    store = TokenStore.write(corpus(spark, [(1, "")]), tokenizer, str(tmp_path))
    assert store.get(1).tolist() == [100_000]


def test_stored_tokens_match_reference_for_sample_documents(spark, sample_dir):
    expected, offset = [], 0
    docs_df = read_documents(spark, sample_dir).select("doc_id", "text")
    for doc_id, text in sorted(docs_df.collect()):
        token_ids = np.array(expected_token_ids(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(stored_tokens(spark, sample_dir).collect()) == expected
