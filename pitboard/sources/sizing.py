"""Partition sizing for jobs that repeatedly sort and join the full results table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame

from pitboard.session import shuffle_partitions, get_size_setting_bytes
from pitboard.sources.archive import Archive
from pitboard.sources.scratch import materialize_job

# Per-task targets: TASK_ROWS entries sort within 100 MB and shuffle as roughly TASK_BYTES.
TASK_ROWS = 250_000
TASK_BYTES = 16 << 20

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SKEW_THRESHOLD_KEY = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"

# Settings are session-wide, so only one job at a time may override and restore them.
_RESIZE_LOCK = RLock()


@contextmanager
def bounded_tasks(archive: Archive) -> Iterator[bool]:
    """Temporarily scale partition settings to the archive size, yielding whether it was needed.

    With a fixed partition count, sorts and aggregations spill once the archive is large enough.
    """
    spark = archive.spark
    num_tasks = math.ceil(archive.estimated_rows("results") / TASK_ROWS)
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        yield False
        return
    with _RESIZE_LOCK:
        overrides = {
            "spark.sql.files.minPartitionNum": max(
                num_tasks, spark.sparkContext.defaultParallelism
            ),
            "spark.sql.shuffle.partitions": max(num_tasks, shuffle_partitions(spark)),
            ADVISORY_PARTITION_SIZE_KEY: min(
                TASK_BYTES, get_size_setting_bytes(spark, ADVISORY_PARTITION_SIZE_KEY)
            ),
            SKEW_THRESHOLD_KEY: min(
                2 * TASK_BYTES, get_size_setting_bytes(spark, SKEW_THRESHOLD_KEY)
            ),
        }
        original_settings = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield True
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_with_bounded_tasks(
    archive: Archive, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run ``job`` under ``bounded_tasks``, materializing its result if settings were overridden."""
    with bounded_tasks(archive) as resized:
        return materialize_job(archive.spark, job, label) if resized else job()
