"""Shingle sets and MinHash keys for LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes k independent minhashes for each of L hash tables. Tensored banding
computes m *half keys* of k/2 minhashes and uses each pair as the key of one table. This gives
m(m - 1)/2 tables, so the number of minhashes grows only with the square root of the table count.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from pitboard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    distinct_per_row,
    to_list_column,
    mix64,
    concat_ranges,
    reduce_rows,
    to_struct_column,
)
from pitboard.llm.words import hash_ngrams, hash_words
from pitboard.llm.workers import map_texts


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding scheme. The defaults give 190 six-minhash tables from 60 minhashes, not 1,140."""

    half_keys: int = 20
    minhashes_per_half: int = 3

    def __post_init__(self) -> None:
        if not 2 <= self.half_keys <= 64 or self.minhashes_per_half < 1:
            raise ValueError(
                "banding needs 2 to 64 half keys, each of one minhash or more"
            )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets of this Jaccard similarity collide in any table."""
        p_match = similarity**self.minhashes_per_half
        num_keys = self.half_keys
        return (
            1
            - (1 - p_match) ** num_keys
            - num_keys * p_match * (1 - p_match) ** (num_keys - 1)
        )

    def sketch(self, text: Column | str, shingle_words: int) -> Column:
        """Return a struct of ``n_shingles``, ``digest`` and ``halves`` for each text's shingles."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingles, bounds = compute_shingle_sets(texts, shingle_words)
            shingle_sets = (shingles[start:stop] for start, stop in pairwise(bounds))
            keys = self.halves(shingles, bounds)
            return to_struct_column(
                n_shingles=np.diff(bounds),
                digest=pa.array(
                    [hashlib.sha256(values).digest()[:16] for values in shingle_sets]
                ),
                halves=to_list_column(
                    keys.ravel(), np.arange(len(bounds)) * self.half_keys
                ),
            )

        return map_texts(
            sketch_batch, text, "n_shingles long, digest binary, halves array<long>"
        )

    def halves(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of half keys per shingle set. Each column is hashed independently."""
        hash_ids = np.arange(
            1, self.half_keys * self.minhashes_per_half + 1, dtype=np.uint64
        )
        seeds = (
            mix64(hash_ids * GOLDEN_GAMMA)
            .view(np.uint32)
            .reshape(self.minhashes_per_half, -1, 2)
        )
        values = shingles.astype(np.uint32)
        keys = hash_ids[: self.half_keys, None] * GOLDEN_GAMMA
        for seed_pairs in seeds:
            minhashes = [
                reduce_rows(np.minimum, (values ^ a) * (b | 1), bounds)
                for a, b in seed_pairs
            ]
            keys = mix64(keys + np.array(minhashes))
        return keys.T.view(np.int64)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct 64-bit shingle hashes per non-null, ASCII-lowercased text as a ragged array.

    A text with too few words yields one shingle of all its words; a text with no words yields none.
    """
    word_hashes, bounds = hash_words(pc.ascii_lower(texts))
    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    shingles = hash_ngrams(word_hashes, bounds, shingle_words)[
        concat_ranges(bounds[1:] - shingle_counts, shingle_counts)
    ]
    return distinct_per_row(mix64(shingles), lengths_to_bounds(shingle_counts))
