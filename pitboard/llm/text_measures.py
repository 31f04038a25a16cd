"""Counts of words, symbols and repetition within each text, by built-in functions alone.

Every text is measured inside its own row, in time n log n, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.llm.corpus import WHITESPACE_CHARS, null_to_empty, collapse_whitespace

# Signs that are frequent in markup and spam but rare in prose.
SYMBOLS = "#*$%&|<>"

WINDOW_WORDS = 3
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_text_metrics(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """The ``carried`` columns and the ``MEASURES`` of each row's ``text``; all 0 for null.

    ``word_chars`` counts the code points in words and ``n_symbols`` the ``SYMBOLS``.
    ``n_dup_lines`` counts the lines that have a word and equal an earlier line. ``n_repeat_words``
    counts the words that lie in a window of three words found twice or more, the first included.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    split = docs.select(
        F.struct(*carried).alias("carried"), null_to_empty("text").alias("text")
    ).select(
        "carried",
        collapse_whitespace(text).alias("text"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
    )
    # Each step is a column of its own that is read twice or more. The optimizer would otherwise
    # move it into a lambda, where it would be computed again for every word.
    measured = (
        split.withColumn("words", F.array_remove(F.split(text, " "), ""))
        .withColumn("hashed", F.sort_array(_hash_windows(words)))
        .withColumn(
            "spelled",
            F.sort_array(_get_candidate_repeat_windows(F.col("hashed"), words)),
        )
    )
    measures = [
        F.size(words),
        F.length(text) - _count_occurrences(text, " "),
        sum((_count_occurrences(text, symbol) for symbol in SYMBOLS), F.lit(0)),
        F.size(lines) - F.size(F.array_distinct(lines)),
        _count_covered_words(
            _filter_repeated_keys(F.col("spelled"), lambda window: window["words"])
        ),
    ]
    named = [
        value.cast("long").alias(name)
        for name, value in zip(TEXT_METRICS, measures, strict=True)
    ]
    # For the same reason the measures leave through a generator, which later filters cannot pass.
    return measured.select("carried.*", F.inline(F.array(F.struct(*named))))


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _hash_windows(words: Column) -> Column:
    """For each window one number: a hash of its words in the upper half, its start in the lower."""

    def hashed(start: Column) -> Column:
        content = F.xxhash64(*(words[start + step] for step in range(WINDOW_WORDS)))
        return F.shiftleft(content, 32).bitwiseOR(start)

    last = F.size(words) - WINDOW_WORDS
    starts = F.slice(
        F.sequence(F.lit(0), F.size(words)), 1, F.greatest(last + 1, F.lit(0))
    )
    return F.transform(starts, hashed)


def _get_candidate_repeat_windows(hashed: Column, words: Column) -> Column:
    """The words and start of each window whose hash recurs. Only their words decide."""

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0xFFFFFFFF).cast("int")
        window = F.concat_ws(
            " ", *(words[start + step] for step in range(WINDOW_WORDS))
        )
        return F.struct(window.alias("words"), start.alias("start"))

    return F.transform(
        _filter_repeated_keys(hashed, lambda number: F.shiftright(number, 32)), spelled
    )


def _filter_repeated_keys(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The elements of a sorted array whose key occurs more than once."""
    return F.filter(
        ordered,
        lambda element, at: (key(element) == key(F.get(ordered, at - 1)))
        | (key(element) == key(F.get(ordered, at + 1))),
    )


def _count_covered_words(windows: Column) -> Column:
    spans = F.transform(
        windows["start"], lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(spans)))
