"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pitboard.llm.components import connected_components
from pitboard.llm.corpus import read_documents
from pitboard.llm.minhash import TensoredBanding, compute_shingle_sets
from pitboard.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from pitboard.llm.parity_filter import build_parity_bitmaps, find_candidate_pairs
from pitboard.llm.queries import near_duplicates
from pitboard.sources.tables import summary_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_random_words,
    generate_prose,
    words_of,
)


def shingles(text, size):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def similar_pairs(shingle_sets):
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * (intersection_size := len(a & b)) >= 80 * (
            len(a) + len(b) - intersection_size
        ):
            yield i, j


def groups_of(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def expected_dedup_rows(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    for (doc_id, _), doc_shingles, group in zip(
        rows,
        shingle_sets,
        groups_of(len(rows), similar_pairs(shingle_sets)),
        strict=True,
    ):
        canonical_id = min(
            (rows[node][0] for node in group if rows[node][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), canonical_id, doc_id == canonical_id


@pytest.mark.parametrize("size", [2, 5])
def test_duplicate_groups_match_brute_force(spark, size):
    base_text = generate_prose(1, 150)
    long_text = generate_prose(2, 20_000)
    variants = [replace_random_words(base_text, seed, seed % 14) for seed in range(150)]
    edit_chain = itertools.accumulate(
        range(30),
        lambda text, seed: replace_random_words(text, seed, 2),
        initial=generate_prose(3, 100),
    )
    at_threshold = ["a b c d e f", "A b c d e", "p q r s t u v w x", "p q r s t u v w"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *edit_chain,
        *at_threshold,
        long_text,
        replace_random_words(long_text, 1, 300),
    ]
    random.Random(size).shuffle(texts)
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (1, "another text"),
        (None, base_text),
        (None, "alone"),
    ]
    result_df = find_near_duplicates(corpus(spark, rows), size).drop("row_key")
    assert Counter(map(tuple, result_df.collect())) == Counter(
        expected_dedup_rows(rows, size)
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    assert sorted(near_duplicates(spark, sample_dir).collect()) == sorted(
        expected_dedup_rows(rows, 2)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_prose(4, 200)
    docs_df = corpus(
        spark,
        [
            (9, replace_random_words(text, 1, 1)),
            (7, text),
            (7, text),
            (3, None),
            (4, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 4, 7]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


def test_half_key_collision_rate_matches_theoretical_probability():
    banding = TensoredBanding()
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (2000, 100), np.uint64)
    offsets = np.arange(2001) * 75
    left_keys, right_keys = (
        banding.halves(hashes.ravel(), offsets)
        for hashes in (unions[:, :75], unions[:, 25:])
    )
    assert (left_keys == right_keys).mean() == pytest.approx(0.5**3, abs=0.01)
    assert ((left_keys == right_keys).sum(axis=1) >= 2).mean() == pytest.approx(
        banding.recall(0.5), abs=0.03
    )
    assert 1 - banding.recall(0.8) < 1 / 77_000


def test_tiled_filter_has_no_false_negatives_and_few_false_positives(spark):
    base_words = generate_prose(5, 135).split()
    texts = [
        replace_random_words(" ".join(base_words[: 120 + n % 16]), n, n % 16)
        for n in range(90)
    ]
    hashes, offsets = compute_shingle_sets(pa.array(texts), 2)
    columns = {
        "node": range(90),
        "size": np.diff(offsets),
        "bitmap": build_parity_bitmaps(hashes, offsets),
    }
    labels = [node if node % 3 else 0 for node in range(90)]
    rows = [(1, node, label, 0b11) for node, label in enumerate(labels)]
    members_df = summary_table(
        spark, rows, "pivot long, node long, label long, shared long"
    )
    pairs_df = find_candidate_pairs(
        members_df, spark.createDataFrame(pa.table(columns)), 80, tile_side=16
    )
    candidate_pairs = set(map(tuple, pairs_df.collect()))
    expected_pairs = {
        (a, b)
        for a, b in similar_pairs(shingles(text, 2) for text in texts)
        if labels[a] != labels[b]
    }
    assert expected_pairs and expected_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.5 * len(expected_pairs)


def test_connected_components_across_multiple_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((99, leaf) for leaf in range(60, 99)),
        (100, 100),
    ]
    components_df = connected_components(
        summary_table(spark, edges, "node long, other long"), 30
    )
    expected_labels = enumerate(map(min, groups_of(101, edges)))
    assert sorted(components_df.collect()) == [
        (node, label) for node, label in expected_labels if node != label
    ]
