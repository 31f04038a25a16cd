"""Explode, count and join n-grams, all partitioned by hash.

The corpus is read as *blocks* of whole documents. N-grams are pre-aggregated per block before the
shuffle, so even one that makes up a third of the corpus is shuffled only once per block. The hash
range is split into *buckets*, with one row per (block, bucket) holding a sorted array of 64-bit
hashes and their counts. This takes about a quarter of the space of one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    to_ragged_bytes,
    mark_run_starts,
    to_list_column,
    concat_ranges,
)
from pitboard.llm.words import hash_ngrams, hash_words
from pitboard.llm.workers import (
    CHUNK_BYTES,
    map_partitions,
    chunk_by_bytes,
    sanitize_text,
)
from pitboard.sources.scratch import materialize

# Counts are stored in one byte. This sentinel means the actual count is the next entry in `large`.
OVERFLOW_COUNT = 255
COUNTS_SCHEMA = "small binary, large binary"

BLOCK_SCHEMA = "n_words long, doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary"

# Rows are megabytes in size, so the Parquet writer must check its buffer after every row.
BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(1 << 23),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class Block:
    """A batch of whole documents, stored as a ragged array of word hashes."""

    doc_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.Table | pa.RecordBatch, row_idx: int) -> Block:
        """Decode one row of ``store_blocks`` output."""
        vocabulary = _from_byte_planes(
            batch["vocabulary"][row_idx : row_idx + 1], np.uint64
        )[0]
        codes = _from_byte_planes(batch["codes"][row_idx : row_idx + 1], np.uint32)[0]
        lengths = batch["lengths"][row_idx].values.to_numpy()
        return cls(
            batch["doc_ids"][row_idx].values,
            vocabulary[codes],
            lengths_to_bounds(lengths),
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and last-word index of every n-gram contained in a single document."""
        ends = concat_ranges(
            self.bounds[:-1] + n - 1, np.maximum(np.diff(self.bounds) - n + 1, 0)
        )
        return hash_ngrams(self.words, self.bounds, n)[ends], ends


def store_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize lowercased texts once and materialize rows with a ``block`` id and ``n_words``."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in chunk_by_bytes(batch["text"], block_bytes):
                texts = batch["text"][block_slice]
                hashed_chunks = [
                    hash_words(pc.utf8_lower(texts[chunk]))
                    for chunk in chunk_by_bytes(texts, CHUNK_BYTES)
                ]
                codes, vocabulary = pd.factorize(
                    np.concatenate([words for words, _ in hashed_chunks])
                )
                lengths = np.concatenate(
                    [np.diff(bounds) for _, bounds in hashed_chunks]
                )
                yield pa.record_batch(
                    {
                        "n_words": [len(codes)],
                        "doc_ids": to_list_column(
                            batch["doc_id"][block_slice], _single_row_bounds(texts)
                        ),
                        "lengths": to_list_column(lengths, _single_row_bounds(texts)),
                        "vocabulary": _to_byte_planes(
                            vocabulary, _single_row_bounds(vocabulary)
                        ),
                        "codes": _to_byte_planes(
                            codes.astype(np.uint32), _single_row_bounds(codes)
                        ),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    blocks = map_partitions(encode_blocks, texts, BLOCK_SCHEMA)
    blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    return materialize(blocks_with_id, "word-blocks", **BLOCK_WRITE_OPTIONS)


def explode_ngrams(blocks: DataFrame, n: int, num_buckets: int) -> DataFrame:
    """Return the distinct n-grams of ``n`` words and their counts for each (block, bucket)."""

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"]):
                sorted_hashes = np.sort(Block.from_row(batch, row_idx).ngrams(n)[0])
                run_bounds = _run_bounds(sorted_hashes)
                ngrams = sorted_hashes[run_bounds[:-1]]
                bucket_ids = ((ngrams >> 32) * np.uint64(num_buckets) >> 32).view(
                    np.int64
                )
                bounds = _run_bounds(bucket_ids)
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids[bounds[:-1]],
                        "block": pa.repeat(block_id, len(bounds) - 1),
                        "ngrams": _to_byte_planes(ngrams, bounds),
                        **_pack_counts(np.diff(run_bounds), bounds),
                    }
                )

    return map_partitions(
        explode_partition,
        blocks,
        f"bucket long, block long, ngrams binary, {COUNTS_SCHEMA}",
    )


def build_count_table(exploded: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum each bucket's n-gram counts across blocks, dropping totals below ``min_count``."""

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        ngrams, _ = _from_byte_planes(rows["ngrams"], np.uint64)
        order = np.argsort(ngrams)
        starts = _run_bounds(ngrams[order])[:-1]
        totals = np.add.reduceat(unpack_counts(rows)[order], starts)
        is_frequent = totals >= min_count
        ngrams = ngrams[order[starts[is_frequent]]]
        totals = totals[is_frequent]
        return pa.table(
            {
                "bucket": rows["bucket"][:1],
                "ngrams": _to_byte_planes(ngrams, _single_row_bounds(ngrams)),
                **_pack_counts(totals, _single_row_bounds(totals)),
            }
        )

    return exploded.groupBy("bucket").applyInArrow(
        aggregate_bucket, f"bucket long, ngrams binary, {COUNTS_SCHEMA}"
    )


def join_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Look up n-gram counts for each (block, bucket), preserving order. Unmatched n-grams get 0."""

    def join_bucket(rows: pa.Table, count_rows: pa.Table) -> pa.Table:
        ngrams, bounds = _from_byte_planes(rows["ngrams"], np.uint64)
        table_ngrams, _ = _from_byte_planes(count_rows["ngrams"], np.uint64)
        counts = np.append(unpack_counts(count_rows), 0)[
            pd.Index(table_ngrams).get_indexer(ngrams)
        ]
        keys = {"block": rows["block"], "bucket": rows["bucket"]}
        return pa.table({**keys, **_pack_counts(counts, bounds)})

    cogrouped = exploded.groupBy("bucket").cogroup(count_table.groupBy("bucket"))
    return cogrouped.applyInArrow(
        join_bucket, f"block long, bucket long, {COUNTS_SCHEMA}"
    )


def unpack_counts(rows: pa.Table) -> np.ndarray:
    """Decode the packed counts of all rows into one flat array."""
    counts = to_ragged_bytes(rows["small"])[0].astype(np.int64)
    counts[counts == OVERFLOW_COUNT] = to_ragged_bytes(rows["large"])[0].view(np.int64)
    return counts


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    overflow_idx = np.flatnonzero(counts >= OVERFLOW_COUNT)
    return {
        "small": to_binary_column(
            np.minimum(counts, OVERFLOW_COUNT).astype(np.uint8), bounds
        ),
        "large": to_binary_column(
            counts[overflow_idx], np.searchsorted(overflow_idx, bounds)
        ),
    }


def _to_byte_planes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each row as byte planes (all first bytes, then all second, ...) to compress better."""
    return to_binary_column(
        _transpose_rows(values, bounds, (-1, values.itemsize)), bounds
    )


def _from_byte_planes(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_bounds = to_ragged_bytes(column)
    values = data.view(dtype)
    bounds = byte_bounds // values.itemsize
    return _transpose_rows(values, bounds, (values.itemsize, -1)), bounds


def _transpose_rows(
    values: np.ndarray, bounds: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Transpose each row's bytes as a matrix of the given shape, batching rows of equal length."""
    result = np.empty_like(values)
    lengths = np.diff(bounds)
    for length in np.unique(lengths[lengths > 0]):
        indices = bounds[:-1][lengths == length, None] + np.arange(length)
        matrices = values[indices].view(np.uint8).reshape(len(indices), *shape)
        transposed = np.ascontiguousarray(matrices.transpose(0, 2, 1))
        result[indices] = transposed.reshape(len(indices), -1).view(values.dtype)
    return result


def _run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(mark_run_starts(sorted_values), True))


def _single_row_bounds(values: np.ndarray | pa.Array) -> np.ndarray:
    return np.array([0, len(values)])
