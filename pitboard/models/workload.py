"""Partitioning of training data and concurrency limits for model fitting."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from statistics import median_low
from threading import Condition

from pyspark.sql import SparkSession

TREES_PER_SUBFOREST = 25

# Driver memory per node (including its final and serialised copies), and the minimum per subforest.
NODE_BYTES = 700
SUBFOREST_MEMORY_MB = 250
MAX_CONCURRENT_SUBFORESTS = 12

# A different seed or fold may produce a larger subforest than the one that was measured.
NODE_HEADROOM = 1.25

# MLlib's cache per row and subforest: bins and bootstrap counts, and three generations of node ids.
ROW_BYTES = 250
NODE_ID_BYTES = 375

# Size of a classifier's histogram bin: one double for each of the two classes.
CLASS_BIN_BYTES = 16


@dataclass(frozen=True)
class Layout:
    """Settings that affect MLlib's sampling and, like the seed, are needed to reproduce a model.

    MLlib draws bootstrap samples per partition, and feature subsets per group of nodes that fits
    in ``histogram_mb``. Every partition builds and shuffles a histogram for every node, which is
    only worthwhile with enough rows. At most ``small_partitions`` are therefore sized by
    ``partition_rows``; they grow to ``full_partition_rows`` before more partitions are added.
    """

    partition_rows: int = 50_000
    max_partitions: int = 10_000
    histogram_mb: int = 64
    small_partitions: int = 4
    full_partition_rows: int = 1_000_000

    def partitions(self, num_rows: int) -> int:
        """Return the number of partitions for ``num_rows`` training rows."""
        limit = max(
            self.small_partitions, math.ceil(num_rows / self.full_partition_rows)
        )
        return min(
            max(math.ceil(num_rows / self.partition_rows), 1),
            limit,
            self.max_partitions,
        )

    def whole_levels(self, bins_per_node: int) -> int:
        """Return how many top levels of a classifier subforest each fit in one node group."""
        return (
            (self.histogram_mb << 20)
            // (TREES_PER_SUBFOREST * bins_per_node * CLASS_BIN_BYTES)
        ).bit_length()


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class TrainingWorkload:
    """Concurrency and caching settings for training. These affect speed only, not results.

    Each subforest caches its own copy of the data and scans it once per level, so exceeding
    executor memory costs far more than leaving cores idle. Caching node ids avoids traversing
    from the root at every level, and helps more than extra subforests once cores are saturated.
    """

    concurrent_groves: int
    cache_node_ids: bool

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        num_rows: int,
        layout: Layout = DEFAULT_LAYOUT,
        max_depth: int = 0,
    ) -> TrainingWorkload:
        """Size the workload for ``num_rows`` rows, targeting two tasks per core if memory allows."""
        cores = spark.sparkContext.defaultParallelism
        partitions = layout.partitions(num_rows)
        core_limit = 2 * math.ceil(cores / partitions)
        memory_limit = estimate_subforest_capacity(
            spark, estimate_max_nodes(num_rows, max_depth), layout
        )
        budget_per_row = _cache_bytes(spark) // max(num_rows, 1)
        limit_with_node_ids = budget_per_row // (ROW_BYTES + NODE_ID_BYTES)
        saturates_cores = (
            limit_with_node_ids > 1 and limit_with_node_ids * partitions > cores
        )
        cache_limit = (
            limit_with_node_ids
            if saturates_cores
            else max(budget_per_row // ROW_BYTES, 1)
        )
        num_subforests = min(
            core_limit, memory_limit, cache_limit, MAX_CONCURRENT_SUBFORESTS
        )
        return cls(
            num_subforests,
            num_subforests * (ROW_BYTES + NODE_ID_BYTES) <= budget_per_row,
        )

    @property
    def concurrent_forests(self) -> int:
        """Number of concurrent forests needed to keep subforest slots busy while one is scored."""
        return math.ceil(self.concurrent_groves / 4)


class ResizableSemaphore:
    """A semaphore whose limit may change while threads wait."""

    def __init__(self) -> None:
        self._inside = 0
        self._left = Condition()

    @contextmanager
    def limited_to(self, get_limit: Callable[[], int]) -> Iterator[None]:
        """Acquire a permit once fewer than ``get_limit()`` are held, rechecking on each release."""
        with self._left:
            self._left.wait_for(lambda: self._inside < get_limit())
            self._inside += 1
        try:
            yield
        finally:
            with self._left:
                self._inside -= 1
                self._left.notify_all()


def estimate_max_nodes(num_rows: int, max_depth: int) -> int:
    """Estimate the node count of a fully grown subforest, bounded by row count and depth."""
    return TREES_PER_SUBFOREST * min(2 ** (max_depth + 1), num_rows // 3)


def estimate_subforest_capacity(
    spark: SparkSession, num_nodes: int, layout: Layout
) -> int:
    """Estimate how many subforests of ``num_nodes`` nodes fit in the driver heap (at least one)."""
    subforest_mb = max(num_nodes * NODE_BYTES // 2**20, SUBFOREST_MEMORY_MB)
    return max(_get_max_heap_mb(spark) // (subforest_mb + 3 * layout.histogram_mb), 1)


def _get_max_heap_mb(spark: SparkSession) -> int:
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // 2**20


def _cache_bytes(spark: SparkSession) -> int:
    """Return total executor storage memory, less a quarter reserved for histogram shuffles."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors] or [
        0
    ]
    # The driver is listed too, but only caches data when there are no other executors.
    return median_low(storage_bytes) * max(len(storage_bytes) - 1, 1) * 3 // 4
