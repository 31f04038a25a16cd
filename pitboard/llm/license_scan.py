"""Detect license texts and notices in documents, tolerating reflowed text and small edits.

Matching uses only lowercased letters and digits. Templates and documents are fingerprinted by
winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Each hit in an inverted index of template
fingerprints votes for a template and a starting word offset. Candidates with enough votes are then
verified by word-level alignment within a band around that offset.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from pitboard.llm.arrays import (
    lengths_to_bounds,
    mark_run_starts,
    concat_ranges,
    find_true_runs,
)
from pitboard.llm.characters import LETTER, NUMBER, to_code_points, folding
from pitboard.llm.license_templates import Template, build_standard_templates
from pitboard.llm.workers import map_texts

MATCHES_TYPE = "array<struct<license string, start long, end long, coverage double>>"
MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)

# Any common substring of NGRAM_SIZE + WINDOW_SIZE - 1 characters yields a shared fingerprint.
NGRAM_SIZE = 8
WINDOW_SIZE = 6

# Minimum fraction of a template's fingerprints that must vote for a candidate.
MIN_VOTE_RATIO = 0.25

# An alignment may drift by a sixth of the template's word count, capped at this many words.
MAX_BAND = 32

MATCH_GAIN, EDIT_COST = 2, 1

# Limits the size of the broadcast index, which takes about 20 bytes per character.
MAX_TEMPLATE_CHARACTERS = 10_000_000

PREFILTER_SIZE = 1 << 20


class TokenizedTexts:
    """Non-null texts tokenized into lowercase alphanumeric words, indexed across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.text_starts = to_code_points(texts)
        self._folded = folding(LETTER, NUMBER).take(code_points)
        self.starts, self.stops = find_true_runs(self._folded != 0)
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def spell(self, first: int, stop: int) -> list[bytes]:
        """Return the words in the index range ``[first, stop)`` as comparable byte strings."""
        spans = zip(
            self.starts[first:stop].tolist(),
            self.stops[first:stop].tolist(),
            strict=True,
        )
        return [self._folded[start:end].tobytes() for start, end in spans]

    def of_text(self, text_id: int) -> list[bytes]:
        """Return all words of the text at the given index."""
        return self.spell(self.bounds[text_id], self.bounds[text_id + 1])

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def fingerprints(self, prefilter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the winnowed hashes that pass ``prefilter`` and each n-gram's first word index."""
        characters = self._folded.compress(self._folded != 0)
        if len(characters) < NGRAM_SIZE + WINDOW_SIZE - 1:
            return characters[:0], self.starts[:0]
        word_starts = lengths_to_bounds(self.stops - self.starts)
        hashes = np.zeros(len(characters) - NGRAM_SIZE + 1, np.uint32)
        for shifted in _sliding_window_columns(characters, NGRAM_SIZE):
            hashes += shifted
            hashes *= np.uint32(0x9E3779B1)
        # Zero out n-grams that span two texts. They become their windows' minima and are dropped.
        boundary_ngrams = (
            word_starts[self.bounds, None] - np.arange(1, NGRAM_SIZE)
        ).ravel()
        hashes[
            boundary_ngrams[(boundary_ngrams >= 0) & (boundary_ngrams < len(hashes))]
        ] = 0
        minima = np.pad(
            reduce(np.minimum, _sliding_window_columns(hashes, WINDOW_SIZE)),
            WINDOW_SIZE - 1,
        )
        positions = np.flatnonzero(
            hashes == reduce(np.maximum, _sliding_window_columns(minima, WINDOW_SIZE))
        )
        selected_hashes = hashes[positions]
        keep_mask = prefilter[selected_hashes & (PREFILTER_SIZE - 1)] & (
            selected_hashes != 0
        )
        return (
            selected_hashes[keep_mask],
            np.searchsorted(word_starts, positions[keep_mask], "right") - 1,
        )


class Alignment(NamedTuple):
    """A scored range of document words, with a bitmask of the template words matched in it."""

    score: int
    first: int
    stop: int
    matched: int


class LicenseScanner:
    """Inverted index of templates. A match must cover ``min_coverage`` of its template's words."""

    def __init__(
        self, templates: Sequence[Template] | None = None, min_coverage: float = 0.8
    ):
        templates = build_standard_templates() if templates is None else templates
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
            )
        self.min_coverage = min_coverage
        self._licenses = [template.license for template in templates]
        tokens = TokenizedTexts(
            pa.array([template.text for template in templates], pa.string())
        )
        required_tokens = TokenizedTexts(
            pa.array([template.required for template in templates], pa.string())
        )
        self._words = [tokens.of_text(i) for i in range(len(templates))]
        self._required = [
            set(required_tokens.of_text(i)) for i in range(len(templates))
        ]
        self._bands = np.clip(np.diff(tokens.bounds) // 6, 2, MAX_BAND)

        hashes, positions = tokens.fingerprints(np.ones(PREFILTER_SIZE, bool))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._templates = tokens.text_of(positions[order])
        self._places = positions[order] - tokens.bounds[self._templates]
        self._sizes = np.bincount(self._templates, minlength=len(templates))
        if not self._sizes.all():
            raise ValueError(
                f"a template needs {NGRAM_SIZE + WINDOW_SIZE - 1} letters or digits at least"
            )
        self._sieve = np.zeros(PREFILTER_SIZE, bool)
        self._sieve[hashes & (PREFILTER_SIZE - 1)] = True

    def scan(self, text: Column | str) -> Column:
        """Return the matches (license, start, end, coverage) in each full text, ordered by start.

        ``start`` and the exclusive ``end`` are zero-based code point offsets. Overlaps are resolved
        by highest alignment score, then highest coverage, then template order. A null or empty
        text has no matches.
        """
        broadcast_scanner = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: broadcast_scanner.value.matches(texts), text, MATCHES_TYPE
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Compute the ``scan`` result for one batch of non-null texts."""
        tokens = TokenizedTexts(texts)
        matches_by_text = defaultdict(list)
        for text_id, template_id, min_start, max_start in self._candidates(tokens):
            template_words = self._words[template_id]
            offset = max(min_start, int(tokens.bounds[text_id]))
            doc_words = tokens.spell(
                offset, min(max_start + len(template_words), tokens.bounds[text_id + 1])
            )
            alignment = align(
                template_words, doc_words, min_start - offset, max_start - offset
            )
            matched_words = [
                word
                for i, word in enumerate(template_words)
                if alignment.matched >> i & 1
            ]
            coverage = len(matched_words) / len(template_words)
            if (
                matched_words
                and coverage >= self.min_coverage
                and self._required[template_id] <= {*matched_words}
            ):
                start = (
                    tokens.starts[offset + alignment.first]
                    - tokens.text_starts[text_id]
                )
                end = (
                    tokens.stops[offset + alignment.stop - 1]
                    - tokens.text_starts[text_id]
                )
                matches_by_text[text_id].append(
                    (-alignment.score, -coverage, template_id, start, end)
                )
        text_lengths = np.diff(tokens.text_starts)
        selected = [
            self._without_overlaps(matches_by_text[text_id], length)
            for text_id, length in enumerate(text_lengths)
        ]
        return pa.array(selected, pa.list_(MATCH_ARROW_TYPE))

    def _candidates(self, tokens: TokenizedTexts) -> Iterator[list[int]]:
        """Yield each candidate's text index, template index, and min and max start word index."""
        hashes, positions = tokens.fingerprints(self._sieve)
        left, right = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        postings = concat_ranges(left, right - left)
        positions = np.repeat(positions, right - left)
        if not len(postings):
            return
        votes = [
            positions - self._places[postings],
            self._templates[postings],
            tokens.text_of(positions),
        ]
        starts, template_ids, text_ids = np.array(votes)[:, np.lexsort(votes)]
        bands = self._bands[template_ids]
        # Cluster votes with nearby start offsets, splitting wide clusters to keep the band narrow.
        is_new_cluster = (
            mark_run_starts(text_ids)
            | mark_run_starts(template_ids)
            | (np.diff(starts, prepend=0) > bands)
        )
        is_new_cluster |= mark_run_starts(
            (starts - starts[is_new_cluster][np.cumsum(is_new_cluster) - 1])
            // (2 * bands + 1)
        )
        first = np.flatnonzero(is_new_cluster)
        last = np.append(first[1:], len(starts)) - 1
        has_enough_votes = (
            last - first + 1 >= MIN_VOTE_RATIO * self._sizes[template_ids[first]]
        )
        first = first[has_enough_votes]
        last = last[has_enough_votes]
        min_starts = starts[first] - bands[first]
        max_starts = starts[last] + bands[first]
        yield from np.column_stack(
            [text_ids[first], template_ids[first], min_starts, max_starts]
        ).tolist()

    def _without_overlaps(
        self, candidates: list[tuple], text_length: int
    ) -> list[tuple]:
        selected = []
        occupied = bytearray(text_length if candidates else 0)
        for _, neg_coverage, template_id, start, end in sorted(candidates):
            if not any(occupied[start:end]):
                occupied[start:end] = b"\x01" * (end - start)
                selected.append(
                    (self._licenses[template_id], start, end, -neg_coverage)
                )
        return sorted(selected, key=lambda match: match[1])


def align(
    template: Sequence, words: Sequence, min_offset: int, max_offset: int
) -> Alignment:
    """Return the best local alignment of ``words`` to ``template`` within the given offset range.

    Uses banded Smith-Waterman. Each cell stores the start index and match bitmask of its own path,
    so only the previous row of the band needs to be retained.
    """
    empty_cell = (0, 0, 0)
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for row, template_word in enumerate(template):
        current_row: dict[int, tuple[int, int, int]] = {}
        for column in range(
            max(0, row + min_offset), min(len(words), row + max_offset + 1)
        ):
            diagonal = prev_row.get(column - 1, empty_cell)
            if words[column] == template_word:
                score, first, match_mask = diagonal if diagonal[0] else (0, column, 0)
                score = score + MATCH_GAIN
                match_mask = match_mask | 1 << row
                if score > best.score:
                    best = Alignment(score, first, column + 1, match_mask)
            else:
                gaps = prev_row.get(column, empty_cell), current_row.get(
                    column - 1, empty_cell
                )
                score, first, match_mask = max(diagonal, *gaps)
                score -= EDIT_COST
            if score > 0:
                current_row[column] = score, first, match_mask
        prev_row = current_row
    return best


def _sliding_window_columns(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return ``width`` views, where view i holds element i of every sliding window."""
    return [
        values[offset : len(values) - width + 1 + offset] for offset in range(width)
    ]
