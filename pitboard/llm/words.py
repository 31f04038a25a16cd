"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitboard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    to_ragged_bytes,
    mix64,
    concat_ranges,
    reduce_rows,
    find_true_runs,
)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word as a ragged array. ``texts`` must not contain nulls."""
    data, bounds = to_ragged_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    starts, stops = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    return hash_spans(data, starts, stops), np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked_blocks = blocks[positions] & _LEADING_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        return mix64(masked_blocks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    lengths = stops - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, tail_block_counts)
    offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_hashes = mix64(
        hash_blocks(starts[span_indices] + offsets, lengths[span_indices] - offsets)
    )
    hashes[long_spans] += reduce_rows(
        np.add, tail_hashes, lengths_to_bounds(tail_block_counts)
    )
    return hashes


def hash_ngrams(
    word_hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the hash of the n-gram ending at each word, truncated at the start of its row."""
    starts, lengths = bounds[:-1], np.diff(bounds)
    row_starts = starts[lengths > 0]
    ngram_hashes = word_hashes
    for _ in range(ngram_size - 1):
        prefix_hashes = np.empty_like(word_hashes)
        prefix_hashes[1:] = mix64(ngram_hashes[:-1])
        prefix_hashes[row_starts] = 0
        ngram_hashes = prefix_hashes + word_hashes
    return ngram_hashes
