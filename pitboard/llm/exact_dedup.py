"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Rows are hash-partitioned into *runs*, each holding one entry per digest in sorted order. Every
round merges each group of ``fan_in`` runs into its first run, as in a binomial tree, until run 0
holds all entries. Digests are bucketed by prefix (the ``lane`` column) and each bucket has its own
merge tree, so even the last round is distributed across the cluster. A duplicate group of any size
starts out spread over all runs and contributes at most ``fan_in`` entries to any later merge.

Entries with the same digest are merged only if their length and an independent checksum also match.
Finally, the full texts in every group are compared, so different texts are never reported as
duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboard.llm.corpus import (
    filter_by_row_keys,
    null_to_empty,
    row_key,
    prefilter_texts_by_id,
    collapse_whitespace,
)
from pitboard.session import shuffle_partitions
from pitboard.sources.scratch import materialize, materialize_job

FAN_IN = 8
BUCKET_PREFIX_BYTES = 3

FINGERPRINT_COLUMNS = ["digest", "length", "checksum"]


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, length and checksum."""


def identity_of(text: Column) -> Column:
    """Return a text's fingerprint: a struct of its SHA-256 digest, byte length and checksum."""
    return F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("length"),
        F.xxhash64(text).alias("checksum"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    n_runs: int | None = None,
    fan_in: int = FAN_IN,
    identify: Callable[[Column], Column] = identity_of,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, digest and ``row_key`` for each input row.

    Texts are compared after collapsing each run of whitespace to one space; null counts as empty.
    ``keep_id`` is the smallest id in a duplicate group, null only if all ids are null. Repeated
    rows each count towards ``group_size`` and get the same result. Other columns are ignored. The
    result does not depend on ``n_runs`` (default: the session's shuffle partitions) or ``fan_in``.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = docs.sparkSession
    n_runs = n_runs or shuffle_partitions(spark)
    text = collapse_whitespace(null_to_empty("text"))

    def group_duplicates() -> DataFrame:
        run_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_runs)).alias("run")
        fingerprinted_docs = docs.select(row_key(), run_id, text.alias("text")).select(
            "row_key", "run", F.inline(F.array(identify(F.col("text"))))
        )
        fingerprints = materialize(fingerprinted_docs, "digests")
        leaves = fingerprints.groupBy("run", *FINGERPRINT_COLUMNS).agg(
            F.min("row_key.doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        root, span = leaves, 1
        while span < n_runs:
            span *= fan_in
            root = merge_runs(root, span)
        # Join the totals to runs first, then to rows, to avoid skew on frequent digests.
        groups_by_run = leaves.select("run", *FINGERPRINT_COLUMNS).join(
            root.drop("run"), FINGERPRINT_COLUMNS
        )
        return fingerprints.join(groups_by_run, ["run", *FINGERPRINT_COLUMNS])

    groups = materialize_job(spark, group_duplicates, "exact-copies")
    duplicate_ids = groups.filter(F.col("group_size") > 1).select("row_key.doc_id")
    _check_digest_collisions(
        prefilter_texts_by_id(docs, duplicate_ids).select(text.alias("text")), identify
    )
    doc_id = F.col("row_key.doc_id")
    is_kept = doc_id.eqNullSafe(F.col("keep_id")).alias("kept")
    return groups.select(
        doc_id.alias("doc_id"), "keep_id", "group_size", is_kept, "digest", "row_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id and all its columns."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs).filter("kept"))


def merge_runs(entries: DataFrame, span: int) -> DataFrame:
    """Run one merge round, combining each range of ``span`` consecutive run ids into the first.

    Each bucket's entries are sorted by digest and id, and the first entry per fingerprint is kept.
    """
    fingerprint_window = Window.partitionBy(
        "run", "lane", *FINGERPRINT_COLUMNS
    ).orderBy(F.asc_nulls_last("keep_id"))
    unbounded_window = fingerprint_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        entries.withColumn("run", F.col("run") - F.col("run") % span)
        .withColumn("lane", F.substring("digest", 1, BUCKET_PREFIX_BYTES))
        .repartition("run", "lane")
        .withColumns(
            {
                "place": F.row_number().over(fingerprint_window),
                "group_size": F.sum("group_size").over(unbounded_window),
            }
        )
        .filter(F.col("place") == 1)
        .drop("lane", "place")
    )


def _check_digest_collisions(
    texts: DataFrame, identify: Callable[[Column], Column]
) -> None:
    distinct_text_counts = texts.distinct().groupBy(identify(F.col("text"))).count()
    if distinct_text_counts.filter(F.col("count") > 1).count():
        raise DigestCollisionError("different texts have the same digest and witness")
