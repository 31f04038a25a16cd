"""Run multi-stage jobs that materialize each stage and free disk space as they progress."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitboard.sources import files
from pitboard.sources.scratch import materialize_job, scratch_folder, scratch_scope
from pitboard.sources.tables import is_committed, write_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run_with_shuffle_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``job``, deleting each step's shuffle files once it is written.

    Spark otherwise keeps them until the next garbage collection, so disk usage would accumulate.
    Later steps read only materialized tables, which survive executor loss.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize_job(spark, job, label)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    folder: str,
    output: str | None = None,
) -> DataFrame:
    """Run each stage on the previous stage's materialized output and return the final result.

    Each stage writes ``<name>.parquet`` under ``output``, which defaults to a scratch folder. A rerun
    resumes from the first uncommitted table, so use a new output folder when the input changes.
    """
    spark = docs.sparkSession
    output = output or scratch_folder(spark, "corpus")
    is_resuming = True
    for name, stage in stages:
        path = files.join_path(output, f"{name}.parquet")
        is_resuming = is_resuming and is_committed(spark, path)
        if not is_resuming:
            with scratch_scope(spark):
                write_parquet(stage(spark, docs, folder), output, name)
        docs = spark.read.parquet(path)
    return docs
