"""Top-k, first and last rows per key, running totals and row numbers for tables of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboard.operators.slicing import SAMPLES_PER_SLICE, SLICE, Slices


def top_k(df: DataFrame, k: int, metric_col: str, tie_breaker_col: str) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col``, ranked from 1 in a leading ``place`` column."""
    order_by = [F.desc(metric_col), F.asc(tie_breaker_col)]
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return _first_n_per_key(
        df, keys, [F.asc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows of each group, with ``recency`` 1 for the final row."""
    return _first_n_per_key(
        df, keys, [F.desc(column) for column in order_by], n, "recency"
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate to each key's latest version, keeping nulls. Versions must be unique per key.

    This uses a hash aggregate, which is cheaper than a sort when most keys occur only once.
    """
    value_cols = [column for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(
        *(F.max_by(column, version_col).alias(column) for column in value_cols)
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    value_exprs: Mapping[str, Column],
    keys: Sequence[str] = (),
    min_rows: int = SAMPLES_PER_SLICE,
) -> DataFrame:
    """Add inclusive cumulative sums of the non-null ``value_exprs``, grouped by ``keys``.

    ``order_by`` is ascending and must be unique within a group. Ordered slices are summed in
    parallel, and each is then offset by the total of the preceding slices. Without keys, the output
    partitions follow the sort order. Groups smaller than ``min_rows`` are not sliced.
    """
    slices = Slices.plan(df, keys, order_by, min_rows=min_rows)
    assigned_df = slices.assign(df)
    return running_totals_across_slices(
        slices.spread(assigned_df), assigned_df, slices, value_exprs
    )


def running_totals_across_slices(
    partitioned_df: DataFrame,
    assigned_df: DataFrame,
    slices: Slices,
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Compute ``running_totals`` for ``partitioned_df``, which is already partitioned by slice.

    ``assigned_df`` holds the same rows, or just their slices and values, in any partitioning.
    """
    running_window = slices.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed_df = partitioned_df.withColumns(
        {name: F.sum(expr).over(running_window) for name, expr in value_exprs.items()}
    )
    if not slices.marks:
        return summed_df.drop(SLICE)

    keys = slices.keys
    slice_key = F.struct(*keys, SLICE).alias("_slice_key")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in value_exprs)
    )
    # Only groups that span a slice boundary have an offset: at most one row per boundary.
    offsets_df = (
        assigned_df.groupBy(*keys, SLICE)
        .agg(*(F.sum(expr).alias(name) for name, expr in value_exprs.items()))
        .select(slice_key, preceding_totals.alias("_before"))
        .filter(F.col("_before")[next(iter(value_exprs))].isNotNull())
    )
    return (
        summed_df.select("*", slice_key)
        .join(F.broadcast(offsets_df), "_slice_key", "left")
        .withColumns(
            {
                name: F.col(name) + F.zeroifnull(F.col("_before")[name])
                for name in value_exprs
            }
        )
        .drop(SLICE, "_slice_key", "_before")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group consecutively from 1, avoiding a single-task sort."""
    return running_totals(df, order_by, {output_col: F.lit(1)}, keys)


def _first_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep ``n`` rows per key. Spark also limits map-side, so a hot key shuffles few rows."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
