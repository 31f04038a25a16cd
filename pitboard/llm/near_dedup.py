"""Near-duplicate detection: MinHash LSH with tensored banding, verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated into a single node.
2. Nodes are bucketed by pairs of half keys. A half key unique to one node cannot cause a
   collision, so it is dropped before the pairs are generated.
3. Each bucket's members are compared with its most representative member, the *pivot*. This takes
   linear time and connects nearly all near duplicates.
4. Where a pivot's buckets still span multiple components, ``parity_filter`` finds all potentially
   similar pairs across them, and these are verified too.

The resulting connected components match those of an all-pairs comparison within every bucket.
Buckets are never capped or collected into a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.llm.arrays import to_list_column, to_struct_column
from pitboard.llm.components import connected_components, with_component_label
from pitboard.llm.corpus import (
    filter_by_row_keys,
    row_key,
    prefilter_texts_by_id,
    bit_mask,
)
from pitboard.llm.minhash import TensoredBanding, compute_shingle_sets
from pitboard.llm.parity_filter import build_parity_bitmaps, find_candidate_pairs
from pitboard.llm.staging import run_with_shuffle_cleanup
from pitboard.llm.workers import map_texts
from pitboard.operators.joins import join_summary
from pitboard.session import shuffle_partitions
from pitboard.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` per input row.

    Two documents are linked if their word shingle sets have a Jaccard similarity of at least
    ``min_percent``; the default banding misses one link in 77,000 at exactly 80%, and far fewer
    above. ``component_id`` is the smallest id in the connected component (null only if all ids are
    null), and ``kept`` is true if it equals the row's id. Text that is null or has no words has no
    shingles or links. Duplicate rows get the same result, and other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingles need a word, and min_percent must lie in (0, 100]")

    def cluster_documents() -> DataFrame:
        sketched_df = docs.select(
            row_key(), banding.sketch("text", shingle_words).alias("sketch")
        )
        node_id = F.monotonically_increasing_id().alias("node")
        signatures_df = materialize(
            sketched_df.select("row_key", "sketch.*", node_id), "sketches"
        )
        nodes_df = materialize(_deduplicate_shingle_sets(signatures_df), "nodes")
        pivot_pairs_df = materialize(_generate_pivot_pairs(nodes_df), "pivot-pairs")
        shingles_df = materialize(
            _compute_candidate_shingle_sets(
                docs, nodes_df, pivot_pairs_df, shingle_words
            ),
            "sets",
        )

        pivot_components_df = connected_components(
            _verify_candidate_pairs(pivot_pairs_df, shingles_df, min_percent)
        )
        members_df = with_component_label(
            pivot_pairs_df.withColumnRenamed("other", "pivot"), pivot_components_df
        )
        remaining_pairs_df = find_candidate_pairs(
            members_df, shingles_df.drop("shingles"), min_percent
        )
        cross_edges_df = _verify_candidate_pairs(
            remaining_pairs_df, shingles_df, min_percent
        )
        components_df = connected_components(
            cross_edges_df.union(pivot_components_df.select("node", "label"))
        )
        return _assign_component_ids(
            signatures_df, with_component_label(nodes_df, components_df)
        )

    return run_with_shuffle_cleanup(docs.sparkSession, cluster_documents, "near-copies")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, preserving all columns."""
    return filter_by_row_keys(
        docs, find_near_duplicates(docs, shingle_words, min_percent).filter("kept")
    )


def _deduplicate_shingle_sets(signatures_df: DataFrame) -> DataFrame:
    return (
        signatures_df.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("row_key.doc_id").alias("first_id"),
            F.min_by(F.struct("node", "row_key", "halves"), "node").alias("sample"),
        )
        .select("digest", "first_id", "sample.*")
    )


def _generate_pivot_pairs(nodes_df: DataFrame) -> DataFrame:
    """Pair each ``node`` with its bucket pivots (``other``) and a bitmask of ``shared`` half keys.

    The pivot is the bucket member with the most frequent half keys. Among edited copies this is
    the original, whichever table they collide in, which keeps the number of distinct pairs low.
    """
    half_keys_df = nodes_df.select(
        "node", F.posexplode("halves").alias("place", "half")
    )
    key_counts_df = half_keys_df.groupBy("half").count().filter(F.col("count") > 1)
    sorted_half_keys = F.sort_array(F.collect_list(F.struct("place", "half"))).alias(
        "halves"
    )
    shared_keys_df = (
        join_summary(half_keys_df, key_counts_df, ["half"])
        .dropna(subset="count")
        .groupBy("node")
        .agg(sorted_half_keys, F.sum("count").alias("weight"))
        .filter(F.size("halves") > 1)
    )
    subsequent_keys = F.slice("halves", F.col("position") + 2, F.size("halves"))
    bucketed_df = (
        materialize(shared_keys_df, "shared-halves")
        .repartition(shuffle_partitions(nodes_df.sparkSession), "node")
        .select("*", F.posexplode("halves").alias("position", "first"))
        .select("node", "weight", "first", F.explode(subsequent_keys).alias("second"))
        .select(
            "node",
            "weight",
            F.xxhash64("first.half", "second.half").alias("bucket"),
            (bit_mask(F.col("first.place")) + bit_mask(F.col("second.place"))).alias(
                "bits"
            ),
        )
    )
    # The fractional hash term breaks ties consistently across buckets.
    priority = F.col("weight") + F.hash("node") / 2.0**32
    pivots_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.max_by("node", priority).alias("other"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    return (
        bucketed_df.join(materialize(pivots_df.drop("members"), "pivots"), "bucket")
        .filter(F.col("node") != F.col("other"))
        .groupBy("node", "other")
        .agg(F.bit_or("bits").alias("shared"))
    )


def _compute_candidate_shingle_sets(
    docs: DataFrame, nodes_df: DataFrame, pairs_df: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``size``, ``shingles`` and ``bitmap`` for each node that appears in ``pairs_df``."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, bounds = compute_shingle_sets(texts, shingle_words)
        return to_struct_column(
            size=np.diff(bounds),
            shingles=to_list_column(shingles.view(np.int64), bounds),
            bitmap=build_parity_bitmaps(shingles, bounds),
        )

    paired_nodes_df = pairs_df.select(
        F.explode(F.array("node", "other")).alias("node")
    ).distinct()
    candidates_df = materialize(
        nodes_df.select("node", "row_key").join(paired_nodes_df, "node"), "candidates"
    )
    prefiltered_df = prefilter_texts_by_id(
        docs, candidates_df.select("row_key.doc_id")
    ).select(row_key(), "text")
    texts_df = prefiltered_df.join(candidates_df, "row_key").dropDuplicates(["row_key"])
    shingle_set = map_texts(
        shingle_batch, "text", "size long, shingles array<long>, bitmap binary"
    )
    return texts_df.select("node", shingle_set.alias("set")).select("node", "set.*")


def _verify_candidate_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, min_percent: int
) -> DataFrame:
    left_df = shingles_df.select("node", "shingles")
    right_df = shingles_df.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")
    )
    intersection_size = F.size(F.array_intersect("shingles", "other_shingles")).cast(
        "long"
    )
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return (
        pairs_df.join(right_df, "other")
        .join(left_df, "node")
        .filter((100 + min_percent) * intersection_size >= min_percent * total_size)
        .select("node", "other")
    )


def _assign_component_ids(signatures_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    component_ids_df = nodes_df.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    digest_lookup_df = join_summary(nodes_df, component_ids_df, ["label"]).select(
        "digest", "component_id"
    )
    doc_id = F.col("row_key.doc_id")
    component_id = F.coalesce("component_id", doc_id)
    return signatures_df.join(digest_lookup_df, "digest", "left").select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "row_key",
    )
