"""Helpers for running Arrow kernels on executors in chunks of bounded size."""

from __future__ import annotations

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps
from pathlib import Path
from threading import Timer
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.arrays import chunk_by_size
from pitboard.sources import files
from pitboard.sources.scratch import application_folder

# Kernels allocate several per-character arrays, which should fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# The JVM and the Python worker both hold several off-heap copies of each Arrow batch.
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8_000_000

IDLE_SECONDS = 8

Built = TypeVar("Built")

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and cap the Arrow batch size unless already set."""
    if spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_KEY, MAX_BATCH_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = files.join_path(
            application_folder(spark, "code"), f"{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def kept_while_used(factory: Callable[[str], Built]) -> Callable[[str], Built]:
    """Cache the latest result across a worker's tasks and evict it after an idle timeout."""
    cached_factory = lru_cache(maxsize=1)(factory)

    def evict() -> None:
        cached_factory.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()

    idle_timer = Timer(IDLE_SECONDS, evict)

    @wraps(factory)
    def wrapper(key: str) -> Built:
        nonlocal idle_timer
        idle_timer.cancel()
        result, idle_timer = cached_factory(key), Timer(IDLE_SECONDS, evict)
        idle_timer.daemon = True
        idle_timer.start()
        return result

    return wrapper


def chunk_by_bytes(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``chunk_bytes``, keeping rows intact."""
    return chunk_by_size(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def map_values(
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel that returns one result per value of a string or binary column."""
    prepare_workers(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch, chunk_bytes):
                yield kernel(batch[chunk])

    return F.arrow_udf(apply, return_type)(values)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Like ``map_values``, but first replace null with "" and invalid UTF-8 with U+FFFD."""
    return map_values(kernel, sanitize_text(text), return_type, chunk_bytes)


def sanitize_text(text: Column | str) -> Column:
    """Return the text as non-null, valid UTF-8, which the kernels require."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_partitions(
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    df: DataFrame,
    schema: str,
) -> DataFrame:
    """Stream each partition through a kernel that may return any number of rows."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(kernel(batches)), schema)
