"""Exact summary statistics for numeric columns, computed from their frequency tables.

A frequency table has the columns ``value`` and ``entries``. Aggregating to one first avoids skew,
because even a very frequent value takes up a single row downstream.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.functions.statistics import finite_or_null, is_finite
from pitboard.operators.joins import join_summary
from pitboard.operators.ranking import running_totals
from pitboard.session import shuffle_partitions
from pitboard.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Up to this many distinct values, ranking in a single task is faster than slicing.
MAX_LOW_CARDINALITY_VALUES = 250_000

# A KLL sketch of this size has a rank error of about 1 in 10,000.
SKETCH_SIZE = 32_768
MAX_SKETCH_GROUPS = 1_000


def unpivot_metrics(
    label_col: str, metrics: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator column with one row per ``metrics`` entry and its key in ``label_col``."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(value.alias(name) for name, value in fields.items()),
        )
        for key, fields in metrics.items()
    ]
    return F.inline(F.array(*structs))


def value_frequencies(df: DataFrame) -> DataFrame:
    """Count the finite values of all columns in one scan, as ``(column_name, value, entries)``."""
    value_exprs = {
        column: {"value": F.col(column).cast("double")} for column in df.columns
    }
    return (
        df.select(unpivot_metrics("column_name", value_exprs))
        .filter(is_finite(F.col("value")))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("entries"))
    )


def describe(frequency_df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per ``column_name``.

    Quartiles are interpolated between adjacent ranks. The ranks come from a distributed
    running total, whereas Spark's built-in ``percentile`` collects a column's values in one task.
    """
    frequency_df = materialize(frequency_df, "frequencies")
    value = F.col("value")
    entries = F.col("entries")
    n = F.col("n")
    totals_df = frequency_df.groupBy("column_name").agg(
        F.sum(entries).alias("n"),
        (F.sum(value * entries) / F.sum(entries)).alias("mean"),
    )
    ranked_df = running_totals(
        frequency_df,
        ["value"],
        {"up_to": entries},
        ["column_name"],
        MAX_LOW_CARDINALITY_VALUES,
    )
    sum_of_squares = F.sum(entries * F.pow(value - F.col("mean"), 2))
    return (
        join_summary(ranked_df, totals_df, ["column_name"])
        .groupBy("column_name", "n", "mean")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, n - 1)).alias("stddev"),
            F.min(value).alias("min_value"),
            *_quartile_aggregates(),
            F.max(value).alias("max_value"),
        )
    )


def low_cardinality_quartiles(frequency_df: DataFrame) -> DataFrame:
    """Compute the count and exact quartiles of inherently low-cardinality columns, such as days."""
    column_window = Window.partitionBy("column_name")
    count_exprs = {
        "n": F.sum("entries").over(column_window),
        "up_to": F.sum("entries").over(column_window.orderBy("value")),
    }
    return (
        frequency_df.withColumns(count_exprs)
        .groupBy("column_name", "n")
        .agg(*_quartile_aggregates())
    )


def sketch_merge_group(spark: SparkSession) -> Column:
    """Return a grouping key that merges per-partition sketches in two stages, not in one task."""
    return F.spark_partition_id() % min(shuffle_partitions(spark), MAX_SKETCH_GROUPS)


def estimate_quartiles(df: DataFrame) -> DataFrame:
    """Compute exact counts and approximate quartiles of each column's finite values in one scan."""
    finite_exprs = {
        name: finite_or_null(F.col(name).cast("double")) for name in df.columns
    }
    partial_aggs = {
        name: {"n": F.count(name), "sketch": F.kll_sketch_agg_double(name, SKETCH_SIZE)}
        for name in df.columns
    }
    merged_sketch = F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUARTILES.values()))
    )
    quartiles = (
        F.when(F.col("n") > 0, estimates[i]).alias(q) for i, q in enumerate(QUARTILES)
    )
    return (
        df.withColumns(finite_exprs | {"_group": sketch_merge_group(df.sparkSession)})
        .groupBy("_group")
        .agg(unpivot_metrics("column_name", partial_aggs))
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"), merged_sketch)
        .select("column_name", "n", *quartiles)
    )


def equal_width_histogram(frequency_df: DataFrame, num_bins: int) -> DataFrame:
    """Count integer values in equal-width bins over their range, as ``(bin, lo, hi, entries)``.

    Bins include their lower edge, and the last also includes its upper edge. Bins are assigned by
    integer arithmetic, so rounding never moves an edge value into an adjacent bin. A single
    distinct value gets a range of width 1 centred on it; empty input returns no rows.
    """
    if num_bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {num_bins}")
    value = F.col("value").cast("bigint")
    bounds_df = frequency_df.agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    ).dropna()
    min_value = F.col("low")
    value_range = F.col("high") - F.col("low")

    bin_index = F.least(
        F.call_function("div", (value - min_value) * num_bins, value_range),
        F.lit(num_bins - 1),
    )
    counts_df = (
        join_summary(frequency_df.dropna(subset="value"), bounds_df, [])
        .groupBy(
            F.when(value_range > 0, bin_index)
            .otherwise(num_bins // 2)
            .cast("int")
            .alias("bin")
        )
        .agg(F.sum("entries").alias("entries"))
    )

    def get_bin_edge(index: Column) -> Column:
        return F.when(
            value_range > 0, min_value + index * value_range / num_bins
        ).otherwise(min_value - 0.5 + index / num_bins)

    return (
        bounds_df.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
        )
        .join(counts_df, "bin", "left")
        .select(
            "bin",
            get_bin_edge(F.col("bin")).alias("lo"),
            get_bin_edge(F.col("bin") + 1).alias("hi"),
            F.zeroifnull("entries").alias("entries"),
        )
    )


def _quartile_aggregates() -> list[Column]:
    """Build quartile aggregates over rows with total count ``n`` and cumulative count ``up_to``."""

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("up_to") > rank, F.col("value")))

    quartiles = []
    for name, q in QUARTILES.items():
        position = (F.col("n") - 1) * q
        lower = get_value_at_rank(F.floor(position))
        upper = get_value_at_rank(F.ceil(position))
        quartiles.append(
            (lower + (upper - lower) * (position - F.floor(position))).alias(name)
        )
    return quartiles
