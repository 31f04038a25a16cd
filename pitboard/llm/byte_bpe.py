"""Byte-level BPE from a rank file, where each line holds a base64 token and its rank (its id).

Texts are split into pieces by ``pretokenizer``. A piece in the vocabulary maps directly to its id.
Otherwise, the adjacent pair whose concatenated bytes have the lowest rank is merged first, with
ties going to the leftmost pair. Each worker caches encoded pieces. There are no special tokens.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    to_ragged_bytes,
    mark_run_starts,
    bounds_to_row_indices,
    chunk_by_size,
    to_struct_column,
)
from pitboard.llm.piece_cache import TOKEN_DTYPE, PieceCache
from pitboard.llm.pretokenizer import split_pieces
from pitboard.llm.tokenization import read_vocabulary
from pitboard.llm.workers import kept_while_used, map_texts, map_values

CHUNK_BYTES = 1 << 20

# Pieces up to this size use vectorized merging (at most one round per byte); longer ones use a heap.
SHORT_PIECE_BYTES = 64

NO_MERGE = 2**31 - 1


class ByteBpe:
    """BPE column functions. The ranks are broadcast, so executors do not need the rank file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ranks = spark.sparkContext.broadcast(read_vocabulary(spark, path))

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as a struct of packed ``ids`` and ``offsets``.

        ``offsets`` are packed like the ids and hold each token's starting byte offset, so a token
        sequence can be mapped back to its text span. A null or empty text has no tokens.
        """

        def encode_batch(texts: pa.Array) -> pa.Array:
            codec = _get_codec(self._ranks.value)
            ids = codec.encode(texts)
            return to_struct_column(ids=ids, offsets=codec.offsets(ids))

        return map_texts(encode_batch, text, "ids binary, offsets binary", CHUNK_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to bytes. Null decodes to empty bytes; unknown ids raise an error."""
        packed_ids = F.coalesce(ids, F.lit(b""))
        return map_values(
            lambda ids: _get_codec(self._ranks.value).decode(ids), packed_ids, "binary"
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` bytes."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            codec = _get_codec(self._ranks.value)
            ids = codec.encode(texts)
            return to_struct_column(ids=ids, decoded=codec.decode(ids))

        return map_texts(
            round_trip_batch, text, "ids binary, decoded binary", CHUNK_BYTES
        )


class Codec:
    """Per-worker BPE vocabulary with a cache of encoded pieces."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the ranks must cover all 256 single bytes")
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = dict(zip(ranks.values(), ranks, strict=True))
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), NO_MERGE])
        self._cache = PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as packed token ids."""
        split_offsets, text_bounds = split_pieces(texts)
        ids, piece_bounds = self._cache.encode(
            to_binary_column(to_ragged_bytes(texts)[0], split_offsets)
        )
        return to_binary_column(ids, piece_bounds[text_bounds])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's packed token ids to bytes."""
        data, token_starts, bounds = self._spell(packed_ids)
        return to_binary_column(data, token_starts[bounds])

    def offsets(self, packed_ids: pa.Array) -> pa.Array:
        """Return each token's starting byte offset within its row."""
        _, token_starts, bounds = self._spell(packed_ids)
        row_starts = np.repeat(token_starts[bounds[:-1]], np.diff(bounds))
        return to_binary_column(
            (token_starts[:-1] - row_starts).astype(TOKEN_DTYPE), bounds
        )

    def _spell(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token bytes, token bounds in bytes, and row bounds in tokens."""
        data, bounds = to_ragged_bytes(packed_ids)
        ids = data.view(TOKEN_DTYPE)
        if (ids >= len(self._tokens)).any() or (
            tokens := self._tokens.take(ids)
        ).null_count:
            raise ValueError("an id is not in the vocabulary")
        return *to_ragged_bytes(tokens), bounds // TOKEN_DTYPE.itemsize

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        lengths = np.diff(to_ragged_bytes(pieces)[1])
        is_token = np.fromiter(
            map(self._ranks.__contains__, piece_bytes), bool, len(piece_bytes)
        )
        is_short = (lengths <= SHORT_PIECE_BYTES) & ~is_token
        short_indices = np.flatnonzero(is_short)
        packed_ids = np.empty(len(pieces), object)
        for chunk in chunk_by_size(lengths[short_indices], 1 << 16):
            merged = self._merge_together(
                *to_ragged_bytes(pieces.take(short_indices[chunk]))
            )
            packed_ids[short_indices[chunk]] = merged.to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(~is_short):
            piece = piece_bytes[row]
            ids = [self._ranks[piece]] if is_token[row] else self._merge_by_heap(piece)
            packed_ids[row] = np.array(ids, TOKEN_DTYPE).tobytes()
        return pa.array(packed_ids, pa.binary())

    def _merge_together(self, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Merge every piece's lowest-rank pair each round, then re-rank the two adjacent pairs."""
        ids = self._byte_ids.take(data)
        piece_indices = bounds_to_row_indices(bounds)
        ranks = np.full(len(ids), NO_MERGE)
        stale = np.arange(len(ids) - 1)
        while True:
            stale = stale[(stale >= 0) & (stale < len(ids) - 1)]
            stale = stale[piece_indices[stale] == piece_indices[stale + 1]]
            ranks[stale] = self._merged[
                self._pairs.get_indexer(ids[stale] << 32 | ids[stale + 1])
            ]
            candidates = np.flatnonzero(ranks != NO_MERGE)
            if not len(candidates):
                counts = np.bincount(piece_indices, minlength=len(bounds) - 1)
                return to_binary_column(
                    ids.astype(TOKEN_DTYPE), lengths_to_bounds(counts)
                )
            group_starts = np.flatnonzero(mark_run_starts(piece_indices[candidates]))
            best = (
                np.minimum.reduceat(ranks[candidates] << 32 | candidates, group_starts)
                & 0xFFFFFFFF
            )
            ids[best], ranks[best] = ranks[best], NO_MERGE
            keep_mask = np.ones(len(ids), bool)
            keep_mask[best + 1] = False
            ids = ids[keep_mask]
            piece_indices = piece_indices[keep_mask]
            ranks = ranks[keep_mask]
            merged_indices = best - np.arange(len(best))
            stale = np.concatenate([merged_indices - 1, merged_indices])

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Encode one piece using a min-heap of candidate merges.

        Tokens form a linked list indexed by start offset. A heap entry becomes stale once either
        of its tokens has been merged.
        """
        size = len(piece)
        ends = list(range(1, size + 2))
        previous = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (end := ends[ends[start]]) <= size:
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], previous[end] = end, 0, start
                push_candidate(previous[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(ends[:size])
            if end
        ]


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse the contents of a rank file into a token-to-rank mapping."""
    lines = (line.split(" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@kept_while_used
def _get_codec(content: str) -> Codec:
    return Codec(parse_ranks(content))
