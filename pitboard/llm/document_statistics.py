"""Language-agnostic document statistics, transformed to be roughly normally distributed."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from pitboard.llm.arrays import count_true_per_row, distinct_per_row, mark_run_starts
from pitboard.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    capitals,
    character_classes,
    to_code_points,
)
from pitboard.llm.words import hash_ngrams, hash_words

# Punctuation common in ordinary prose. All other special characters count as symbols.
PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—¿、。，"

CAPITAL, MARK, LINE_END = range(SPACE + 1, SPACE + 4)

# Counts and their ratios, which are log-transformed.
SIZE_STATISTICS = ("words", "word_length", "words_per_line")
# Fractions, which get an arcsine square root transform to stabilize their variance.
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "prose_marks",
    "symbols",
    "repeated_words",
    "repeated_word_pairs",
    "stuttered_words",
)
STATISTICS = (*SIZE_STATISTICS, *RATIO_STATISTICS)

# Added to each fraction's denominator so one capital or repeat in a short text is not an outlier.
RATIO_SMOOTHING = 10


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per non-null text; all are 0 for a text without words."""
    code_points, bounds = to_code_points(texts)
    classes = _build_character_class_table().take(code_points)
    n_non_upper, n_upper, n_digits, n_punctuation, n_symbols, n_lines = (
        count_true_per_row(classes == char_class, bounds)
        for char_class in (LETTER, CAPITAL, NUMBER, MARK, OTHER, LINE_END)
    )
    n_non_space = n_non_upper + n_upper + n_digits + n_punctuation + n_symbols

    hashes, word_bounds = hash_words(texts)
    n_words = np.diff(word_bounds)
    is_run_start = mark_run_starts(hashes)
    is_run_start[word_bounds[:-1][n_words > 0]] = True

    def count_duplicates(values: np.ndarray) -> np.ndarray:
        return n_words - np.diff(distinct_per_row(values, word_bounds)[1])

    sizes = [n_words, n_non_space / np.maximum(n_words, 1), n_words / n_lines]
    ratio_terms = [
        (n_upper, n_non_upper + n_upper),
        (n_digits, n_non_space),
        (n_punctuation, n_non_space),
        (n_symbols, n_non_space),
        (count_duplicates(hashes), n_words),
        (count_duplicates(hash_ngrams(hashes, word_bounds, 2)), n_words),
        (n_words - count_true_per_row(is_run_start, word_bounds), n_words),
    ]
    sqrt_ratios = [
        np.sqrt(count / (total + RATIO_SMOOTHING)) for count, total in ratio_terms
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(sqrt_ratios)])


@cache
def _build_character_class_table() -> np.ndarray:
    classes = character_classes().copy()
    classes[capitals()] = CAPITAL
    classes[[ord(char) for char in PROSE_PUNCTUATION]] = MARK
    classes[ord("\n")] = LINE_END
    return classes
