"""Count inversions (discordant pairs) between two orderings without a self-join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_inversions(
    df: DataFrame,
    keys: Sequence[str],
    first_col: str,
    second_col: str,
    count_exprs: Mapping[str, Column],
) -> DataFrame:
    """Count pairs per group where one row is lower in ``first_col`` and higher in ``second_col``.

    Both columns must be non-null integers. Each of ``count_exprs`` is an aggregate that counts
    eligible rows and produces one output column. Groups with a constant ``second_col`` are omitted.

    Two distinct ranks in ``second_col`` share a binary prefix, followed by a bit that is set only
    in the higher rank. For each bit, a running count over rows with the same prefix therefore
    finds every pair exactly once, at a total cost of O(n log n).
    """
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(second_col)) - 1
    max_rank = F.max("rank").over(Window.partitionBy(*keys))
    bits_df = (
        df.groupBy(*keys, F.col(first_col).cast("bigint").alias(first_col), second_col)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn("rank", rank)
        .withColumn("highest", max_rank)
        .filter(F.col("highest") > 0)
        .withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("highest")) - 1))
        )
        .withColumn(
            "leading", F.call_function("shiftright", F.col("rank"), F.col("bit") + 1)
        )
        .withColumn("is_high", F.getbit("rank", "bit") == 1)
    )
    prefix_window = Window.partitionBy(*keys, "bit", "leading").orderBy(first_col)
    preceding_window = prefix_window.rangeBetween(Window.unboundedPreceding, -1)
    pair_counts = {
        name: F.col(name)
        * F.sum(F.when(F.col("is_high"), F.col(name))).over(preceding_window)
        for name in count_exprs
    }
    return (
        bits_df.withColumns(pair_counts)
        .filter(~F.col("is_high"))
        .groupBy(*keys)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_exprs))
    )
