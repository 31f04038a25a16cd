"""Test the DataFrame implementation of Stupid Backoff against a recursive reference."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pitboard.llm.backoff_lm import score_documents
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, generate_prose, words_of

PROSE_TEXTS = [
    generate_prose(0, 8000, "ab"),
    *(generate_prose(n, n, "abc") for n in range(40)),
]
TEXTS = [*EDGE_CASE_TEXTS, "x " * 700, "x x y x", *PROSE_TEXTS]


def ngram_counts(texts, order):
    counts = Counter()
    for text in texts:
        words = words_of((text or "").lower())
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(
                tuple(words[i : i + size]) for i in range(len(words) - size + 1)
            )
    return counts


def log_score(text, counts, order):
    def score_ngram(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = tuple(words_of((text or "").lower()))
    end_offsets = range(1, len(words) + 1)
    return sum(
        math.log(score_ngram(words[max(0, end - order) : end])) for end in end_offsets
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 1 << 20), (4, 400), (1, 1)])
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    docs_df = corpus(spark, enumerate(TEXTS))
    rows = sorted(
        score_documents(docs_df, order=order, block_bytes=block_bytes).collect()
    )
    counts = ngram_counts(TEXTS, order)
    expected = [
        log_score(text, counts - ngram_counts([text], order), order) for text in TEXTS
    ]
    assert [row.log_score for row in rows] == pytest.approx(expected)
    assert [row.perplexity is None for row in rows] == [
        not words_of(text) for text in TEXTS
    ]


def test_score_with_training_corpus_matches_manual_calculation(spark):
    training_df = corpus(spark, [(1, "a b c"), (2, "A b d")])
    rows = score_documents(
        corpus(spark, [(None, "a b c d e")] * 2), training_df
    ).collect()
    expected_score = math.log(2 / 6 * 1 * 1 / 2 * (0.4**2 / 6) * (0.4**3 / 7))
    assert (
        rows
        == [
            (
                None,
                5,
                pytest.approx(expected_score),
                1,
                1,
                pytest.approx(math.exp(-expected_score / 5)),
            )
        ]
        * 2
    )


def test_handles_empty_input(spark):
    assert score_documents(corpus(spark, [])).collect() == []
