"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pitboard.sources import files

_JOB_FOLDERS: ContextVar[list[str] | None] = ContextVar("job_folders", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = application_folder(spark, label)
    if (scope_folders := _JOB_FOLDERS.get()) is not None:
        scope_folders.append(folder)
    return folder


def application_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and deleted on application exit."""
    folder = files.join_path(
        _scratch_root(spark), f"pitboard-{label}-{uuid.uuid4().hex}"
    )
    files.create_temp_folder(spark, folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    scope_folders: list[str] = []
    token = _JOB_FOLDERS.set(scope_folders)
    try:
        yield
    finally:
        _JOB_FOLDERS.reset(token)
        for folder in scope_folders:
            files.remove_temp_folder(spark, folder)


def materialize(df: DataFrame, label: str, **parquet_options: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss and gives the planner accurate size
    statistics, so it is broadcast only when it really is small.
    """
    return _write(df, scratch_folder(df.sparkSession, label), parquet_options)


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark, label)
    with scratch_scope(spark):
        return _write(job(), folder, {})


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(application_folder(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def _write(df: DataFrame, folder: str, options: dict[str, str]) -> DataFrame:
    df.write.options(**options).mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the warehouse folder in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")
