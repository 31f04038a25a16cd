"""Test tree-merge exact deduplication against a dictionary-based reference."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitboard.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
    identity_of,
)
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, generate_prose

LONG_TEXT = generate_prose(1, 40_000)
WHITESPACE_VARIANTS = ["a b", "a\tb", "a \n b", " a b", "a b ", "A b", "a\xa0b"]
TEXTS = [*EDGE_CASE_TEXTS, *WHITESPACE_VARIANTS, LONG_TEXT, LONG_TEXT, LONG_TEXT + "!"]
ROWS = [
    *((500 - i, text) for i, text in enumerate(TEXTS + ["hot"] * 100)),
    *[(-1, "twice"), (-1, "twice"), (-1, "a b"), (None, "hot"), (None, "nameless")],
]


def expected_dedup_rows(rows):
    normalized_texts = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows
    ]
    ids_by_text = defaultdict(list)
    for (doc_id, _), text in zip(rows, normalized_texts, strict=True):
        ids_by_text[text].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).digest()
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, digest)
            for doc_id in ids
        )


@pytest.mark.parametrize(("runs", "fan_in"), [(1, 8), (13, 2), (70, 8)])
def test_duplicate_groups_are_independent_of_merge_tree_shape(spark, runs, fan_in):
    result_df = find_exact_duplicates(corpus(spark, ROWS), runs, fan_in).drop("row_key")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        expected_dedup_rows(ROWS)
    )


def test_secondary_fingerprint_resolves_digest_collisions(spark):
    def constant_digest_identity(text):
        return identity_of(text).withField("digest", F.lit(b"same"))

    rows = find_exact_duplicates(
        corpus(spark, ROWS), identify=constant_digest_identity
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        row[:4] for row in expected_dedup_rows(ROWS)
    )


def test_full_fingerprint_collision_raises(spark):
    docs_df = corpus(spark, [(1, "one"), (2, "two")])
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(
            docs_df, identify=lambda text: identity_of(F.length(text).cast("string"))
        )


def test_keeps_one_row_per_normalized_text(spark):
    docs_df = corpus(
        spark, [(3, "x  y"), (2, "x\ny"), (2, "x\ny"), (5, None), (4, ""), (None, "z")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(2, "x\ny"), (4, ""), (None, "z")]
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(corpus(spark, [])).collect() == []
