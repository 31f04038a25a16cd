"""CSV and Parquet readers and writers that preserve string values exactly."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from pitboard.session import get_size_setting_bytes
from pitboard.sources import files

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Validate each file's header against the schema and fail on malformed records.
CSV_VALIDATION_OPTIONS = {"enforceSchema": "false", "mode": "FAILFAST"}

MAX_HEADER_BYTES = 1 << 14

# A deliberately high estimate of the average field size, including the delimiter.
CSV_FIELD_BYTES = 16


class MissingColumnsError(ValueError):
    """Raised when a stored table is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Fail if any required columns are missing, listing them all in the error."""
    available_set = set(available)
    if missing := [column for column in required if column not in available_set]:
        raise MissingColumnsError(f"{source} lacks the columns: {', '.join(missing)}")


def text_schema(columns: Iterable[str]) -> StructType:
    """Build an all-string schema for the given columns."""
    return StructType([StructField(column, StringType()) for column in columns])


def csv_read_options(
    spark: SparkSession, path: str, multi_line: bool = True
) -> dict[str, str]:
    """Return CSV options for ``path``, assuming all files use the first header's line ending.

    ``lineSep`` is set explicitly because the parser would otherwise normalise line breaks in
    quoted values. ``multi_line`` allows such values, but prevents splitting a file across tasks.
    """
    if not multi_line:
        return CSV_DIALECT | CSV_VALIDATION_OPTIONS
    first_file = next(
        (file for file in files.list_data_files(spark, path) if file.size), None
    )
    head = (
        files.read_head(spark, first_file.path, MAX_HEADER_BYTES) if first_file else b""
    )
    line_sep = re.search(rb"\r\n|\r|\n", head + b"\n")[0].decode()
    return (
        CSV_DIALECT
        | CSV_VALIDATION_OPTIONS
        | {"multiLine": "true", "lineSep": line_sep}
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Read CSV with an explicit schema, failing if a header does not match it."""
    return (
        spark.read.options(**csv_read_options(spark, path, multi_line))
        .schema(schema)
        .csv(path)
    )


def repartition_large_files(df: DataFrame, path: str) -> DataFrame:
    """Repartition to the input split size if a file at ``path`` is too large for one task."""
    spark = df.sparkSession
    max_partition_bytes = get_size_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    sizes = [file.size for file in files.list_data_files(spark, path)]
    has_large_file = max(sizes, default=0) > 2 * max_partition_bytes
    return (
        df.repartition(math.ceil(sum(sizes) / max_partition_bytes))
        if has_large_file
        else df
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or folder."""
    return spark.read.options(**CSV_DIALECT).csv(path).columns


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` with a header as the CSV table ``name`` in ``folder`` and read it back.

    Part files are capped at roughly one input split, so readers do not need to repartition.
    """
    path = _output_path(df.sparkSession, folder, f"{name}.csv")
    max_bytes = get_size_setting_bytes(
        df.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    max_records = math.ceil(max_bytes / (CSV_FIELD_BYTES * len(df.columns)))
    configured_max_records = int(
        df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    if configured_max_records > 0:
        max_records = min(max_records, configured_max_records)
    df.write.options(**CSV_DIALECT, maxRecordsPerFile=max_records).mode(
        "overwrite"
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``folder`` and read it back."""
    path = _output_path(df.sparkSession, folder, f"{name}.parquet")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed_table_path(spark: SparkSession, folder: str, file_name: str) -> str:
    """Return the path of an upstream job's output table, failing unless it was committed."""
    path = files.join_path(folder, file_name)
    if not is_committed(spark, path):
        raise FileNotFoundError(f"{path} is missing or was only partly written")
    return path


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains Spark's ``_SUCCESS`` commit marker."""
    return files.exists(spark, files.join_path(path, "_SUCCESS"))


def summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a job's summary metrics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _output_path(spark: SparkSession, folder: str, file_name: str) -> str:
    """Return a table's output path. Only previous Spark output may be overwritten."""
    path = files.join_path(folder, file_name)
    if not files.all_names_match(spark, path, "{part-*,_*,.*}"):
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced"
        )
    return path
