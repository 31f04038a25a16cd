"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A file's URI, size in bytes and modification time."""

    path: str
    size: int
    modified: int


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URI, including the file system scheme Spark would use."""
    return _resolve_path(spark, path)[1].toUri().toASCIIString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    return _resolve_path(spark, path)[1].equals(_resolve_path(spark, other_path)[1])


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, folder, pattern)
    )


def all_names_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether every name in a folder matches a glob, without fetching each name."""
    return len(_list_statuses(spark, folder, pattern)) == len(
        _list_statuses(spark, folder, "*")
    )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Recursively yield the files at or under ``path``, skipping marker and checksum files."""
    for status in _list_statuses(spark, path, "[!_.]*"):
        if status.isDirectory():
            yield from list_data_files(spark, status.getPath().toString())
        else:
            yield DataFile(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the files' paths, sizes and modification times to detect changed input."""
    return hashlib.sha256(
        repr(sorted(list_data_files(spark, path))).encode()
    ).hexdigest()


def read_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` of a file, decompressing it based on its extension."""
    fs, hadoop_path = _resolve_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file such as a manifest."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing one."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Fail if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder now, but only if ``create_temp_folder`` created it in this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def _list_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
