"""Join-based scoring with a stupid-backoff n-gram model (Brants et al., EMNLP 2007).

A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by a
backoff factor for each dropped context word. The model is never loaded into memory: for each n, a
hash-partitioned count table is joined to the exploded n-grams, and the resulting scores are summed
per document.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    count_true_per_row,
    mark_run_starts,
    bounds_to_row_indices,
    reduce_rows,
)
from pitboard.llm.ngram_tables import (
    Block,
    build_count_table,
    explode_ngrams,
    join_counts,
    store_blocks,
    unpack_counts,
)
from pitboard.llm.staging import run_with_shuffle_cleanup
from pitboard.session import shuffle_partitions
from pitboard.sources.scratch import materialize

SCORES_SCHEMA = "doc_id long, n_words long, log_score double, n_unknown_words long, n_full_matches long"

# These two limits bound per-task memory usage.
BLOCK_BYTES = 1 << 23
NGRAMS_PER_BUCKET = 1 << 20


def score_documents(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, n_words, log_score, n_unknown_words, n_full_matches and perplexity per row.

    Counts cover all n-grams of lowercased words in ``training_docs``. If it is omitted, each
    document is scored leave-one-out against all *other* rows of ``docs``, so its own n-grams cannot
    inflate its score; duplicate rows count as other rows. Words at the start of a document use the
    available context. An unknown word backs off once more, to 1 / (training word count + 1).

    ``log_score`` sums natural logarithms, and ``n_full_matches`` counts the known n-grams of full
    ``order``. A text that is null or has no words gets zero counts, a zero score and a null
    perplexity. Other columns are ignored. N-grams are identified by 64-bit hashes.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff must lie in (0, 1]")
    spark = docs.sparkSession
    leave_one_out = training_docs is None

    def compute_scores() -> DataFrame:
        blocks = store_blocks(docs, block_bytes)
        training_blocks = (
            blocks if leave_one_out else store_blocks(training_docs, block_bytes)
        )
        n_training_words = _count_total_words(training_blocks)
        max_words = (
            n_training_words
            if leave_one_out
            else max(n_training_words, _count_total_words(blocks))
        )
        n_buckets = max(
            shuffle_partitions(spark), math.ceil(max_words / NGRAMS_PER_BUCKET)
        )

        def look_up_counts(ngram_size: int) -> DataFrame:
            ngrams = explode_ngrams(blocks, ngram_size, n_buckets)
            if leave_one_out:
                # Prune n-grams that occur only once, as no other document can contain them.
                count_table = build_count_table(ngrams, min_count=2)
            else:
                count_table = build_count_table(
                    explode_ngrams(training_blocks, ngram_size, n_buckets)
                )
            matches = join_counts(ngrams, count_table).withColumn(
                "size", F.lit(ngram_size)
            )
            return materialize(matches, "ngram-counts", compression="zstd")

        def score_group(block_rows: pa.Table, matches: pa.Table) -> pa.Table:
            block = Block.from_row(block_rows, 0)
            return _score_block(
                block, matches, n_training_words, leave_one_out, order, backoff
            )

        matches = reduce(
            DataFrame.unionByName, map(look_up_counts, range(order, 0, -1))
        )
        return (
            blocks.groupBy("block")
            .cogroup(matches.groupBy("block"))
            .applyInArrow(score_group, SCORES_SCHEMA)
        )

    scores = run_with_shuffle_cleanup(spark, compute_scores, "backoff-scores")
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _count_total_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _score_block(
    block: Block,
    matches: pa.Table,
    n_training_words: int,
    leave_one_out: bool,
    order: int,
    backoff: float,
) -> pa.Table:
    lengths = np.diff(block.bounds)
    context_counts = np.repeat(n_training_words - leave_one_out * lengths, lengths)
    scores = -np.log1p(context_counts)
    match_counts = []
    for ngram_size in range(1, order + 1):
        ngrams, ends = block.ngrams(ngram_size)
        totals = unpack_counts(
            matches.filter(pc.equal(matches["size"], ngram_size)).sort_by("bucket")
        )
        doc_indices = (
            bounds_to_row_indices(block.bounds)[ends] if leave_one_out else None
        )
        counts = np.zeros(len(scores), np.int64)
        counts[ends] = _get_counts_per_occurrence(ngrams, totals, doc_indices)
        is_known = counts > 0
        scores[ends] += math.log(backoff)
        scores[is_known] = np.log(
            counts[is_known] / np.maximum(context_counts, counts)[is_known]
        )
        context_counts = np.roll(counts, 1)
        match_counts.append(count_true_per_row(is_known, block.bounds).astype(np.int64))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": lengths,
            "log_score": reduce_rows(np.add, scores, block.bounds),
            "n_unknown_words": lengths - match_counts[0],
            "n_full_matches": match_counts[-1],
        }
    )


def _get_counts_per_occurrence(
    ngrams: np.ndarray, totals: np.ndarray, doc_indices: np.ndarray | None
) -> np.ndarray:
    """Return the total count for each n-gram occurrence.

    If ``doc_indices`` is given, occurrences in the same document are subtracted.
    ``totals`` must be aligned with the distinct n-grams in ascending order.
    """
    sort_order = np.argsort(ngrams)
    is_first = mark_run_starts(ngrams[sort_order])
    group_ids = np.cumsum(is_first) - 1
    sorted_counts = totals[group_ids]
    if doc_indices is not None:
        sort_order = np.sort(group_ids << 32 | sort_order) & 0xFFFFFFFF
        in_doc_counts = np.diff(
            np.flatnonzero(is_first | mark_run_starts(doc_indices[sort_order])),
            append=len(sort_order),
        )
        sorted_counts = np.maximum(
            sorted_counts - np.repeat(in_doc_counts, in_doc_counts), 0
        )
    counts = np.empty_like(sorted_counts)
    counts[sort_order] = sorted_counts
    return counts
