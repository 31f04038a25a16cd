"""Test packing against a linear first-fit reference, and the document-to-sequence round trip."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitboard.llm.packing import (
    TournamentTree,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from pitboard.llm.queries import packed_pieces
from pitboard.llm.tokenization import DocumentTokenizer, resolve_vocabulary_path
from tests.llm.test_tokenization import reference_token_ids
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, generate_prose, unpack_token_ids

VOCABULARY = "byte_bpe_50k.json"
TEXTS = [
    *EDGE_CASE_TEXTS,
    " a" * 63,
    " a" * 64,
    generate_prose(0, 5000),
    *(generate_prose(n, n % 40) for n in range(150)),
]
ROWS = [*enumerate(TEXTS), (4, "a"), (None, "no id")]


@pytest.fixture(scope="module")
def pieces(spark):
    tokenizer = DocumentTokenizer(spark, resolve_vocabulary_path(VOCABULARY), end_id=0)
    return tokenize_and_split(corpus(spark, ROWS).coalesce(2), tokenizer, 64)


def first_fit(sizes, capacity):
    bin_loads = [0] * len(sizes)
    for size in sizes:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + size <= capacity
        )
        yield bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += size


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=200))
def test_tournament_tree_matches_linear_first_fit(sizes):
    assert list(map(TournamentTree(20).place, sizes)) == list(first_fit(sizes, 20))


def test_single_group_is_packed_by_first_fit_decreasing(pieces):
    rows = pack_pieces(pieces, 64, groups=1).collect()
    lengths = [row.length for row in rows]
    assert lengths == sorted(lengths, reverse=True)
    assert [(row.sequence_id, row.offset) for row in rows] == list(
        first_fit(lengths, 64)
    )


def test_sequences_contain_every_token_exactly_once(pieces):
    packed_df = pack_pieces(pieces, 64, groups=5)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    piece_counts = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        token_ids = unpack_token_ids(sequences[row.sequence_id].ids)[
            row.offset : row.offset + row.length
        ]
        piece_counts[row.doc_id, row.doc_tokens, row.start, tuple(token_ids)] += 1

    tokenized_docs = [
        (doc_id, (*reference_token_ids(VOCABULARY, text), 0)) for doc_id, text in ROWS
    ]
    assert piece_counts == Counter(
        (doc_id, len(token_ids), start, token_ids[start : start + 64])
        for doc_id, token_ids in tokenized_docs
        for start in range(0, len(token_ids), 64)
    )
    for sequence_id, length in sequence_lengths.items():
        padding = 0 if length.bit_count() == 1 else 64 - length
        assert (
            length <= 64
            and unpack_token_ids(sequences[sequence_id].ids)[length:] == [7] * padding
        )


def test_packing_is_idempotent_and_independent_of_partitioning(pieces):
    packed_df = pack_pieces(pieces, 64, groups=5)
    repacked_df = pack_pieces(packed_df.repartition(3), 64, groups=5)
    assert Counter(repacked_df.collect()) == Counter(packed_df.collect())


@pytest.mark.parametrize("doc_id", [None, 7])
def test_documents_with_same_id_are_distributed_across_groups(spark, doc_id):
    tokenizer = DocumentTokenizer(spark, resolve_vocabulary_path(VOCABULARY), end_id=0)
    docs_df = corpus(
        spark, [(doc_id, generate_prose(seed, 40)) for seed in range(200)]
    ).coalesce(1)
    rows = pack_pieces(
        tokenize_and_split(docs_df, tokenizer, 64), 64, groups=4
    ).collect()
    group_assignments = {(row.doc_key, row.sequence_id % 4) for row in rows}
    assert len(rows) > len(group_assignments) == 200
    assert max(Counter(group for _, group in group_assignments).values()) < 75


def test_handles_empty_input(pieces):
    assert (
        assemble_sequences(pack_pieces(pieces.limit(0), 64, groups=1), 64, 0).collect()
        == []
    )


def test_packing_efficiency_on_sample_documents(spark, sample_dir):
    rows = packed_pieces(spark, sample_dir).collect()
    assert sum(row.length for row in rows) > 0.97 * 1024 * len(
        {row.sequence_id for row in rows}
    )
