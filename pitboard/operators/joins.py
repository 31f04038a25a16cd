"""Joins that handle skewed keys and large inputs on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.session import shuffle_partitions
from pitboard.sources.scratch import materialize

MAX_BROADCAST_BYTES = 16 << 20


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join an aggregate that has one row per join key, or a single row if ``keys`` is empty.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle, which an aggregate on the join keys does not. ``coalesce`` hides the
    aggregate's partitioning from the planner, which restores that plan shape.
    """
    if not keys:
        scalar_summary = summary_df.select(F.struct("*")).scalar()
        return df.withColumn("_summary", scalar_summary).select(
            *df.columns, "_summary.*"
        )
    return df.join(
        summary_df.coalesce(shuffle_partitions(df.sparkSession)), list(keys), "left"
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left-semi-join on all columns of ``keys_df``, hiding the partitioning from the planner.

    A downstream aggregate that reused the join's partitioning would prevent skew join handling.
    """
    matched_df = df.join(keys_df, keys_df.columns, "left_semi")
    return matched_df.coalesce(shuffle_partitions(df.sparkSession))


def cross_join(
    left_df: DataFrame,
    right_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Cross-join two DataFrames, for results that are inherently a Cartesian product.

    ``left_df`` is repartitioned first, so a small ``right_df`` does not limit parallelism.
    ``right_df`` is measured and broadcast if small; otherwise each task joins one partition of
    each side. ``num_partitions`` defaults to the session's shuffle partitions.
    """
    right_df = materialize(right_df, "options")
    size_bytes = (
        right_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    strategy = (
        "broadcast" if size_bytes <= max_broadcast_bytes else "shuffle_replicate_nl"
    )
    repartitioned_df = left_df.repartition(
        num_partitions or shuffle_partitions(left_df.sparkSession)
    )
    return repartitioned_df.crossJoin(right_df.hint(strategy))
