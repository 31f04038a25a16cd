"""Gaussian kernel density estimation in time linear in the number of values.

Evaluating every kernel at every grid point would cost O(values * points), so this module uses the
fast Gauss transform (Greengard and Strain, 1991, in the Taylor form of Yang et al., 2003).
With ``u`` and ``z`` the offsets of a value and of a grid point from the centre of a narrow box,
measured in bandwidths,

    exp(-(z - u)^2 / 2) = exp(-z^2 / 2) * sum over k of z^k * [exp(-u^2 / 2) * u^k / k!]

The bracketed term does not depend on the grid, so one map-side aggregation reduces all values to a
few coefficients per box. Only the boxes are then exploded to their nearby grid points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboard.operators.joins import join_summary
from pitboard.session import shuffle_partitions
from pitboard.sources.scratch import materialize

# Measured in bandwidths. Beyond the cutoff a kernel is below 1e-30 of its peak.
BOX_WIDTH = 0.25
KERNEL_CUTOFF = 12
MAX_BIN_WIDTH = 1 / 16

# Sixteen Taylor terms match direct summation to rounding error. Three stay within 0.2% of the
# peak, and an odd number of terms never gives a negative density.
EXACT_TERMS = 16
APPROX_TERMS = 3

MIN_DENSITY = 1e-12
PEAK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class EvaluationGrid:
    """Evenly spaced points over the range of a group's values.

    The range is padded on both sides by ``margin`` times its length. The first point is the lower
    bound; the last is the upper bound, or one step before it if ``include_end`` is false.
    """

    points: int
    margin: float = 0.0
    include_end: bool = True

    @property
    def intervals(self) -> int:
        """Number of intervals in the padded range."""
        return self.points - 1 if self.include_end else self.points


def kernel_density(
    df: DataFrame,
    value_col: str,
    grid: EvaluationGrid,
    keys: Sequence[str] = (),
    num_terms: int = EXACT_TERMS,
) -> DataFrame:
    """Estimate the density of a finite column per group, as ``(*keys, entries, i, x, density)``.

    The range and bandwidth (Scott's rule) are computed per group. Groups with fewer than two
    distinct values have no bandwidth and are omitted. ``df`` is scanned twice.
    """
    values_df = df.select(
        *keys, F.col(value_col).cast("double").alias("value"), F.lit(1).alias("weight")
    )
    stddev = F.stddev_samp("value").alias("spread")
    summary_df = values_df.groupBy(*keys).agg(
        F.count("value").alias("entries"), stddev, *_range_aggregates()
    )
    return _evaluate_density(
        values_df, _curve_parameters(summary_df, keys, grid), grid, keys, num_terms
    )


def binned_density(
    df: DataFrame,
    value_col: str,
    bin_width: float,
    grid: EvaluationGrid,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Approximate ``kernel_density`` by replacing the values in each bin with their mean.

    ``df`` is scanned once and only the bins are materialized. Counts, ranges and bandwidths stay
    exact. If ``bin_width`` is too large for any group's bandwidth, it retries with narrower bins.
    """
    values_df = df.select(*keys, F.col(value_col).cast("double").alias("value"))
    bin_stats_df = values_df.groupBy(
        *keys, F.rint(F.col("value") / bin_width).alias("bin")
    ).agg(
        F.count("value").alias("weight"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        *_range_aggregates(),
    )
    bins_df = materialize(bin_stats_df, "bins").withColumnRenamed("mean", "value")
    weight = F.col("weight")
    means_df = bins_df.groupBy(*keys).agg(
        (F.sum(weight * F.col("value")) / F.sum(weight)).alias("mean")
    )
    sum_of_squares = F.sum(
        weight * (F.col("variance") + F.pow(F.col("value") - F.col("mean"), 2))
    )
    summary_df = (
        join_summary(bins_df, means_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("entries"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(weight) - 1)).alias("spread"),
            *_range_aggregates("low", "high"),
        )
    )
    params_df = _curve_parameters(summary_df, keys, grid)
    min_bandwidth = params_df.agg(F.min("bandwidth")).first()[0]
    if min_bandwidth is not None and bin_width > MAX_BIN_WIDTH * min_bandwidth:
        return binned_density(
            df, value_col, MAX_BIN_WIDTH * min_bandwidth / 2, grid, keys
        )
    return _evaluate_density(bins_df, params_df, grid, keys, APPROX_TERMS)


def density_peaks(density_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the peak of each curve, breaking ties within rounding error by the smallest ``x``."""
    max_density = F.max("density").over(Window.partitionBy(*keys))
    return (
        density_df.withColumn("highest", max_density)
        .filter(F.col("density") >= F.col("highest") * (1 - PEAK_TOLERANCE))
        .groupBy(*keys, "entries")
        .agg(F.min("x").alias("x"), F.min_by("density", "i").alias("density"))
    )


def _evaluate_density(
    values_df: DataFrame,
    params_df: DataFrame,
    grid: EvaluationGrid,
    keys: Sequence[str],
    num_terms: int,
) -> DataFrame:
    """Evaluate each group's density at its grid points, from values with a ``weight`` column."""
    boxes_df = _box_taylor_coefficients(
        join_summary(values_df, params_df, keys).dropna(subset="bandwidth"),
        keys,
        num_terms,
    )
    boxes_df = boxes_df.repartition(shuffle_partitions(values_df.sparkSession))
    sums_df = _kernel_sums(
        join_summary(boxes_df, params_df, keys), keys, grid, num_terms
    )

    points_df = params_df.withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.lit(grid.points - 1)))
    )
    density = F.col("kernels") / (
        F.col("entries") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return points_df.join(sums_df, [*keys, "i"], "left").select(
        *keys,
        "entries",
        "i",
        (F.col("start") + F.col("i") * F.col("span") / grid.intervals).alias("x"),
        F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
    )


def _range_aggregates(min_col: str = "value", max_col: str = "value") -> list[Column]:
    return [F.min(min_col).alias("low"), F.max(max_col).alias("high")]


def _curve_parameters(
    summary_df: DataFrame, keys: Sequence[str], grid: EvaluationGrid
) -> DataFrame:
    """Compute each group's value count, bandwidth, and grid start and span."""
    min_value = F.col("low")
    value_range = F.col("high") - F.col("low")
    params_df = summary_df.select(
        *keys,
        "entries",
        (F.col("spread") * F.pow("entries", -1 / 5)).alias("bandwidth"),
        (min_value - value_range * grid.margin).alias("start"),
        (value_range * (1 + 2 * grid.margin)).alias("span"),
    )
    return materialize(
        params_df.filter((F.col("span") > 0) & (F.col("bandwidth") > 0)), "curves"
    )


def _box_taylor_coefficients(
    values_df: DataFrame, keys: Sequence[str], num_terms: int
) -> DataFrame:
    """Compute each box's centre (in bandwidths from the grid start) and Taylor coefficients."""
    offset = (F.col("value") - F.col("start")) / F.col("bandwidth")
    centred_df = values_df.withColumn("centre", F.rint(offset / BOX_WIDTH) * BOX_WIDTH)
    centred_df = centred_df.withColumn("u", offset - F.col("centre"))
    u = F.col("u")
    term = F.col("weight") * F.exp(-u * u / 2)
    coefficients = []
    for k in range(num_terms):
        coefficients.append((F.sum(term) / float(math.factorial(k))).alias(f"c{k}"))
        term = term * u
    return centred_df.groupBy(*keys, "centre").agg(*coefficients)


def _kernel_sums(
    boxes_df: DataFrame, keys: Sequence[str], grid: EvaluationGrid, num_terms: int
) -> DataFrame:
    """Sum the kernel contributions at each grid point from the boxes within the cutoff."""
    grid_step = F.col("span") / grid.intervals / F.col("bandwidth")
    first_index = F.greatest(
        F.floor((F.col("centre") - KERNEL_CUTOFF) / grid_step), F.lit(0)
    )
    last_index = F.least(
        F.ceil((F.col("centre") + KERNEL_CUTOFF) / grid_step), F.lit(grid.points - 1)
    )
    z = F.col("z")
    series = F.lit(0.0)
    for k in reversed(range(num_terms)):
        series = series * z + F.col(f"c{k}")
    return (
        boxes_df.withColumn(
            "i", F.explode(F.sequence(first_index.cast("int"), last_index.cast("int")))
        )
        .withColumn("z", F.col("i") * grid_step - F.col("centre"))
        .groupBy(*keys, "i")
        .agg(F.sum(F.exp(-z * z / 2) * series).alias("kernels"))
    )
