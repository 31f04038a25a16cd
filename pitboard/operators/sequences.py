"""Features from a group's preceding rows: lags and exponentially weighted moving averages."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitboard.operators.ranking import running_totals_across_slices
from pitboard.operators.slicing import IS_OVERLAP, Slices
from pitboard.sources.scratch import materialize

# Up to this group size, sorting in a single task is faster than slicing.
MIN_ROWS_TO_SLICE = 20_000

# Values scaled by this factor are still far from overflowing a double.
MAX_SCALE = 2.0**500

# Number of preceding rows in the group, i.e. the zero-based row index.
EARLIER = "_earlier"
STRETCH = "_stretch"


@dataclass(frozen=True)
class Decay:
    """Exponential decay weights: 1 for the latest value, times ``1 - alpha`` for each step back."""

    alpha: float

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(
                f"alpha must lie strictly between 0 and 1, not {self.alpha}"
            )

    @property
    def block_rows(self) -> int:
        """Maximum rows in one running sum before the inverse weights exceed ``MAX_SCALE``."""
        return math.floor(-math.log(MAX_SCALE, 1 - self.alpha))

    def weight(self, lag: Column | int) -> Column:
        """Return the weight of the value ``lag`` steps before the latest."""
        return F.pow(F.lit(1 - self.alpha), lag)

    def total_weight(self, count: Column) -> Column:
        """Return the total weight of the latest ``count`` values."""
        return (1 - self.weight(count)) / (1 - self.weight(1))

    def chain(self, partial_sums: Column, length: int) -> Column:
        """Combine the weighted sums of consecutive runs of ``length`` values into one."""
        return F.aggregate(
            partial_sums, F.lit(0.0), lambda acc, x: acc * self.weight(length) + x
        )


@dataclass(frozen=True)
class Previous:
    """Lag feature: a column's value in the previous row, or ``default`` if missing or null."""

    column: str
    default: int | float

    def over(self, window: WindowSpec) -> Column:
        """Return the lag expression over an ordered window."""
        return F.coalesce(F.lag(self.column).over(window), F.lit(self.default))


@dataclass(frozen=True)
class Smoothed:
    """Exponentially weighted moving average (EWMA) of a non-null column over all preceding rows.

    The first row of a group gets ``default``. Within a *block* of rows the weighted sum is a plain
    running sum of scaled values. Longer histories carry forward the sums of preceding blocks, and
    those too large for one task also carry sums across *segments* of blocks (keyed by ``STRETCH``).
    Blocks are aligned to a group's first row, so the result does not depend on the segment size.
    """

    column: str
    decay: Decay
    default: float

    def within_one_block(self, window: WindowSpec) -> Column:
        """Return the EWMA expression for ordered groups of at most ``decay.block_rows`` rows."""
        return self._mean(self._running_sum(window, F.col(EARLIER)))

    def add_to_groups(
        self, df: DataFrame, output_col: str, keys: Sequence[str]
    ) -> DataFrame:
        """Add the EWMA for groups that each fit in one task, without an extra shuffle."""
        return self._with_sum(df, output_col, keys).withColumn(
            output_col, self._mean(F.col(output_col))
        )

    def add_by_stretches(
        self, df: DataFrame, output_col: str, keys: Sequence[str], target_rows: float
    ) -> DataFrame:
        """Add the EWMA for groups of any size, broadcasting one sum per full segment."""
        segment_rows = self.decay.block_rows * math.ceil(
            target_rows / self.decay.block_rows
        )
        offset = F.col(EARLIER) % segment_rows
        segmented_df = materialize(df, "numbered").withColumn(
            STRETCH, F.col(EARLIER) - offset
        )
        summed_df = self._with_sum(
            segmented_df.repartition(*keys, STRETCH), output_col, [*keys, STRETCH]
        )

        segment_sums = F.collect_list(self._including_own(output_col)).over(
            _running_window(*keys)
        )
        carryover_df = summed_df.filter(offset == segment_rows - 1).select(
            F.struct(*keys, (F.col(EARLIER) + 1).alias(STRETCH)).alias("_next"),
            self.decay.chain(segment_sums, segment_rows).alias("_carried"),
        )
        weighted_sum = F.col(output_col) + F.zeroifnull("_carried") * self.decay.weight(
            offset
        )
        return (
            summed_df.join(
                F.broadcast(carryover_df),
                F.struct(*keys, STRETCH) == F.col("_next"),
                "left",
            )
            .withColumn(output_col, self._mean(weighted_sum))
            .drop(STRETCH, "_next", "_carried")
        )

    def _with_sum(self, df: DataFrame, sum_col: str, keys: Sequence[str]) -> DataFrame:
        """Add the weighted sum over the preceding rows with the same ``keys``."""
        block_rows = self.decay.block_rows
        offset = F.col(EARLIER) % block_rows
        is_block_end = offset == block_rows - 1
        block_sums = F.collect_list(F.when(is_block_end, self._including_own(sum_col)))
        cumulative_sum = self.decay.chain(
            block_sums.over(_running_window(*keys, is_block_end)), block_rows
        )
        carryover = F.last("_through", ignorenulls=True).over(
            _preceding_window(_running_window(*keys))
        )
        return (
            df.withColumn(
                sum_col,
                self._running_sum(
                    _running_window(*keys, F.col(EARLIER) - offset), offset
                ),
            )
            .withColumn("_through", F.when(is_block_end, cumulative_sum))
            .withColumn(
                sum_col,
                F.col(sum_col)
                + F.coalesce(carryover, F.lit(0)) * self.decay.weight(offset),
            )
            .drop("_through")
        )

    def _running_sum(self, block_window: WindowSpec, offset: Column) -> Column:
        scaled_sum = F.sum(F.col(self.column) * self.decay.weight(-offset)).over(
            _preceding_window(block_window)
        )
        return F.coalesce(scaled_sum, F.lit(0)) / self.decay.weight(1 - offset)

    def _including_own(self, sum_col: str) -> Column:
        return F.col(sum_col) * self.decay.weight(1) + F.col(self.column)

    def _mean(self, weighted_sum: Column) -> Column:
        num_preceding = F.col(EARLIER)
        return F.when(
            num_preceding > 0, weighted_sum / self.decay.total_weight(num_preceding)
        ).otherwise(self.default)


def add_history_features(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    features: Mapping[str, Previous | Smoothed],
    min_rows: int = MIN_ROWS_TO_SLICE,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add ``features`` per group of ``keys``, computed over its full history of any length.

    ``order_by`` is ascending and must be unique within a group. Short histories need one shuffle
    and one sort. A group too large for one task is split into slices that each overlap the previous
    slice by one row. Planning scans the ``keys`` and ``order_by`` columns; ``outline`` is an
    optional, cheaper DataFrame with the same rows in those columns.
    """
    output_cols = list(dict.fromkeys([*df.columns, *features]))
    ewma_features = {name: f for name, f in features.items() if isinstance(f, Smoothed)}
    outline = (df if outline is None else outline).select(*keys, *order_by)
    max_group_size = outline.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    slices = None
    if max_group_size > min_rows:
        outline = materialize(outline, "outline")
        slices = Slices.plan(outline, keys, order_by, min_rows=min_rows, overlap=1)

    def build_lag_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: f.over(window)
            for name, f in features.items()
            if name not in ewma_features
        }

    if slices and slices.marks:
        df = slices.spread(slices.assign_with_context(df))
        df = df.withColumns(build_lag_exprs(slices.window())).filter(
            F.col(IS_OVERLAP) == 0
        )
        if ewma_features:
            df = running_totals_across_slices(
                df, slices.assign(outline), slices, {EARLIER: F.lit(1)}
            )
            df = df.withColumn(EARLIER, F.col(EARLIER) - 1)
        for name, feature in ewma_features.items():
            df = feature.add_by_stretches(df, name, keys, slices.slice_rows)
        return df.select(*output_cols)

    window = Window.partitionBy(*keys).orderBy(*order_by)
    df = df.withColumns(
        build_lag_exprs(window) | {EARLIER: F.row_number().over(window) - 1}
    )
    for name, feature in ewma_features.items():
        if max_group_size <= feature.decay.block_rows:
            df = df.withColumn(name, feature.within_one_block(window))
        else:
            df = feature.add_to_groups(df, name, keys)
    return df.select(*output_cols)


def _running_window(*keys: Column | str) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(EARLIER)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
