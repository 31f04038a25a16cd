"""Prune dissimilar pairs of sets in buckets of any size, with no false negatives.

A set's *parity bitmap* is built by flipping the bit at each element's hash. Shared elements cancel,
so the Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference
(Sandes, Teodoro and Melo, 2020). A pair that fails the bitmap check therefore cannot reach the
similarity threshold and is never emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    to_ragged_bytes,
    bounds_to_row_indices,
    chunk_by_size,
    concat_ranges,
)
from pitboard.llm.workers import map_partitions
from pitboard.operators.joins import join_summary

BITS_PER_ELEMENT = 4
TILE_SIZE = 256
CHUNK_VALUES = 1 << 18


def build_parity_bitmaps(elements: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a bitmap for each set of hashes, with a power-of-two width scaled to the set's size."""
    sizes = np.diff(bounds)
    widths = 1 << np.ceil(np.log2(np.maximum(BITS_PER_ELEMENT * sizes, 64))).astype(
        np.int64
    )
    bit_bounds = lengths_to_bounds(widths)
    set_idx = bounds_to_row_indices(bounds)
    bit_idx = bit_bounds[set_idx] + (elements.view(np.int64) & (widths[set_idx] - 1))
    flip_counts = np.bincount(bit_idx, minlength=bit_bounds[-1])
    return to_binary_column(np.packbits(flip_counts & 1), bit_bounds // 8)


def find_candidate_pairs(
    members: DataFrame, bitmaps: DataFrame, min_percent: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return possibly similar (``node``, ``other``) pairs that share a bucket but differ in label.

    ``bitmaps`` has node, size and bitmap. ``members`` has pivot, node, label and ``shared``, a bitmask
    of the half keys shared with the pivot. Two nodes with two of those bits in common share a bucket,
    so all of a pivot's buckets are filtered at once. Nodes with the pivot's most common label need not
    be compared with each other, so the cost scales with the number of other nodes (*outsiders*).
    Comparisons are split into tiles of about ``tile_side`` outsiders by ``tile_side`` members.
    """
    mixed_label_pivots = (
        members.groupBy("pivot", "label")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(F.struct("count", "label")).alias("commonest"),
            F.sum("count").alias("members"),
        )
        .filter(F.col("members") > F.col("commonest.count"))
    )
    grid_rows = F.ceil((F.col("members") - F.col("commonest.count")) / tile_side)
    grid_cols = F.ceil(F.col("members") / tile_side)
    node_row, node_col = (
        F.pmod(F.xxhash64("node"), count) for count in (grid_rows, grid_cols)
    )
    is_outsider = F.col("label") != F.col("commonest.label")

    def build_range(start: Column, count: Column, step: Column) -> Column:
        return F.sequence(start, start + (count - 1) * step, step)

    column_tiles = build_range(node_col, grid_rows, grid_cols)
    row_tiles = build_range(node_row * grid_cols, grid_cols, F.lit(1).cast("long"))
    node_tiles = F.when(is_outsider, F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    entry = F.struct(
        "node",
        "label",
        "shared",
        "size",
        "bitmap",
        is_outsider.alias("is_outsider"),
        (is_outsider & (F.floor(F.col("tile") / grid_cols) == node_row)).alias("asks"),
        (F.col("tile") % grid_cols == node_col).alias("answers"),
    )
    tiles = (
        join_summary(members, mixed_label_pivots, ["pivot"])
        .dropna(subset="members")
        .join(bitmaps, "node")
        .withColumn("tile", F.explode(node_tiles))
        .groupBy("pivot", "tile")
        .agg(F.collect_list(entry).alias("entries"))
        .select("entries")
    )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs in _filter_tile_pairs(batch["entries"], min_percent):
                yield pa.record_batch(list(np.unique(pairs, axis=1)), ["node", "other"])

    return map_partitions(filter_partition, tiles, "node long, other long").distinct()


def _filter_tile_pairs(tiles: pa.ListArray, min_percent: int) -> Iterator[np.ndarray]:
    entries = tiles.flatten()
    tile_idx = bounds_to_row_indices(
        lengths_to_bounds(tiles.value_lengths().to_numpy())
    )
    node, label, shared, size, is_outsider, is_probe, is_target = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in (
            "node",
            "label",
            "shared",
            "size",
            "is_outsider",
            "asks",
            "answers",
        )
    )
    data, byte_bounds = to_ragged_bytes(entries.field("bitmap"))
    words = data.view(np.uint64)
    word_bounds = byte_bounds // 8

    probe_idx = np.flatnonzero(is_probe)
    target_idx = np.flatnonzero(is_target)
    starts = np.searchsorted(tile_idx[target_idx], tile_idx[probe_idx], "left")
    counts = (
        np.searchsorted(tile_idx[target_idx], tile_idx[probe_idx], "right") - starts
    )
    for chunk in chunk_by_size(counts, CHUNK_VALUES):
        left = np.repeat(probe_idx[chunk], counts[chunk])
        right = target_idx[concat_ranges(starts[chunk], counts[chunk])]
        max_distance = (
            (size[left] + size[right]) * (100 - min_percent) // (100 + min_percent)
        )
        is_candidate = (label[left] != label[right]) & (
            ~is_outsider[right] | (node[left] < node[right])
        )
        is_candidate &= (
            np.bitwise_count((shared[left] & shared[right]).view(np.uint64)) >= 2
        )
        is_candidate &= np.abs(size[left] - size[right]) <= max_distance
        left = left[is_candidate]
        right = right[is_candidate]
        passes_filter = (
            _hamming_distances(words, word_bounds, left, right)
            <= max_distance[is_candidate]
        )
        if passes_filter.any():
            yield np.sort(
                [node[left[passes_filter]], node[right[passes_filter]]], axis=0
            )


def _hamming_distances(
    words: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding the wider bitmap to the narrower width."""
    widths = np.diff(bounds)
    distances = np.zeros(len(left), np.int64)

    def xor_fold(bitmap_idx: np.ndarray, width: int) -> np.ndarray:
        bitmap_words = words[
            bounds[bitmap_idx, None] + np.arange(widths[bitmap_idx[0]])
        ]
        return np.bitwise_xor.reduce(
            bitmap_words.reshape(len(bitmap_idx), -1, width), axis=1
        )

    width_keys = widths[left] << 32 | widths[right]
    for width_key in np.unique(width_keys):
        matching_idx = np.flatnonzero(width_keys == width_key)
        min_width, max_width = sorted(divmod(width_key, 1 << 32))
        for chunk in chunk_by_size(np.full(len(matching_idx), max_width), CHUNK_VALUES):
            pair_idx = matching_idx[chunk]
            differences = xor_fold(left[pair_idx], min_width) ^ xor_fold(
                right[pair_idx], min_width
            )
            distances[pair_idx] = np.bitwise_count(differences).sum(axis=1)
    return distances
