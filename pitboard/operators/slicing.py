"""Split skewed groups into contiguous slices, so that window functions over them run in parallel.

A window sends a whole group to one task, and adaptive query execution cannot split it. Here two
cheap sampling passes find the groups that exceed one task's share of the table and choose their
split points. These are embedded in the plan as literals. A row's slice is therefore a deterministic
function of the row alone, and a retried task assigns the same slices.

Sampling only determines the split points. Every row is kept, and results do not depend on them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitboard.session import shuffle_partitions

SLICE = "_slice"
IS_OVERLAP = "_borrowed"
BOUNDARIES_PASSED = "_marks_passed"

# Several slices per task reduce the imbalance caused by hash partitioning collisions.
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class Slices:
    """The slice boundaries for the groups of a table.

    ``marks`` holds two boundaries per split point, as JSON and in ascending order: the row at which
    the overlap with the next slice starts, and the row at which that slice begins. A slice has
    about ``slice_rows`` rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    marks: tuple[str, ...]
    slice_rows: float

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        min_rows: int,
        overlap: int = 0,
    ) -> Slices:
        """Choose boundaries for groups larger than both ``min_rows`` and one task's share of ``df``.

        ``order`` is ascending and must uniquely identify each row of a group. Each slice can
        include at least ``overlap`` rows from the previous one as context.
        """
        large_groups, rows_per_task = _find_large_groups(df, keys, order, min_rows)
        boundaries = (
            _compute_boundaries(df, keys, order, large_groups, rows_per_task, overlap)
            if large_groups
            else []
        )
        return cls(
            tuple(keys),
            tuple(order),
            tuple(boundaries),
            rows_per_task / SLICES_PER_TASK,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice id, which increases with the sort order.

        The id is emitted by a generator so that the optimizer cannot inline the binary search into
        later filters and joins, where the expression would double in size with every step.
        """
        slice_id = F.explode(F.array(F.shiftright(BOUNDARIES_PASSED, 1)))
        return self._count_marks_passed(df).select(*df.columns, slice_id.alias(SLICE))

    def assign_with_context(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but also copy overlap rows to the next slice, with ``IS_OVERLAP`` 1."""
        slice_id = F.shiftright(BOUNDARIES_PASSED, 1)
        in_overlap = F.col(BOUNDARIES_PASSED).bitwiseAND(1) == 1
        slices = F.posexplode(
            F.when(in_overlap, F.array(slice_id, slice_id + 1)).otherwise(
                F.array(slice_id)
            )
        )
        return self._count_marks_passed(df).select(
            *df.columns, slices.alias(IS_OVERLAP, SLICE)
        )

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by slice. Without keys, the partitions follow the sort order."""
        if self.keys:
            return sliced_df.repartition(*self.keys, SLICE)
        return sliced_df.repartitionById(len(self.marks) // 2 + 1, SLICE)

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by group and slice."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def _count_marks_passed(self, df: DataFrame) -> DataFrame:
        """Count the boundaries at or before each row by binary search, one bit per step."""
        columns = [*self.keys, *self.order]
        boundaries_type = ArrayType(df.select(*columns).schema)
        df = df.withColumn(BOUNDARIES_PASSED, F.lit(0))
        for bit in reversed(range(len(self.marks).bit_length())):
            pivots = self.marks[2**bit - 1 :: 2 ** (bit + 1)]
            pivot = F.get(
                F.from_json(F.lit(f"[{','.join(pivots)}]"), boundaries_type),
                F.col(BOUNDARIES_PASSED),
            )
            is_passed = F.when(pivot <= F.struct(*columns), 1).otherwise(0)
            df = df.withColumn(
                BOUNDARIES_PASSED, F.col(BOUNDARIES_PASSED) * 2 + is_passed
            )
        return df


def _find_large_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], min_rows: int
) -> tuple[list[int], float]:
    """Return the hashes of the groups to split (at most one per task) and the target task size."""
    num_tasks = shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SLICES_PER_TASK * SAMPLES_PER_SLICE / min_rows)
    sample = _sample_rows(df, order, fraction).select(_group_hash(keys).alias("group"))
    candidates = (
        sample.rollup("group").count().filter(F.col("count") > min_rows * fraction)
    )
    sample_sizes = dict(candidates.orderBy(F.desc("count")).take(num_tasks + 1))
    total_rows = sample_sizes.pop(None, 0) / fraction
    # The last term avoids over-partitioning a small table on a large cluster.
    rows_per_task = max(min_rows, total_rows / num_tasks, 16 * math.sqrt(total_rows))
    return [
        group for group, size in sample_sizes.items() if size / fraction > rows_per_task
    ], rows_per_task


def _compute_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    large_groups: list[int],
    rows_per_task: float,
    overlap: int,
) -> list[str]:
    """Choose boundaries at regular intervals in a sample sized only by the number of tasks.

    The sample is a subset of the input, so a lag of ``overlap`` spans at least as many input rows.
    """
    stride = max(SAMPLES_PER_SLICE, 8 * overlap)
    fraction = min(1.0, stride * SLICES_PER_TASK / rows_per_task)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    sort_key = F.struct(*keys, *order)
    split_points = (
        _sample_rows(df, order, fraction)
        .filter(_group_hash(keys).isin(large_groups))
        .select(
            F.row_number().over(group_window).alias("number"),
            F.array(F.lag(sort_key, overlap).over(group_window), sort_key).alias(
                "marks"
            ),
        )
        .filter(F.col("number") % stride == 0)
    )
    boundaries = F.sort_array(F.flatten(F.collect_list("marks")))
    return split_points.agg(
        F.transform(boundaries, lambda boundary: F.to_json(boundary))
    ).first()[0]


def _sample_rows(df: DataFrame, order: Sequence[str], fraction: float) -> DataFrame:
    """Sample rows deterministically, using a hash filter that Spark pushes down below joins."""
    return df.filter(F.abs(F.xxhash64(order[-1]) / 2.0**63) <= fraction)


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)
