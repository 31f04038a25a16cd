"""Pre-run data quality checks on an archive: missing tables, bad join keys and malformed values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.features.entries import (
    DRIVER_STANDING_KEYS,
    QUALIFYING_KEYS,
    TEAM_STANDING_KEYS,
)
from pitboard.functions.cleaning import clean_text
from pitboard.operators.distributions import unpivot_metrics
from pitboard.session import map_concurrently
from pitboard.sources.archive import Archive
from pitboard.sources.schemas import FEATURE_TABLES, OPTIONAL_TABLES, TABLES
from pitboard.sources.scratch import scratch_folder
from pitboard.sources.tables import summary_table, write_parquet

# The joins of the feature job, as target table -> (source table, join keys).
FEATURE_JOINS = {
    "races": ("results", ("raceId",)),
    "drivers": ("results", ("driverId",)),
    "constructors": ("results", ("constructorId",)),
    "statuses": ("results", ("statusId",)),
    "driver_standings": ("results", DRIVER_STANDING_KEYS),
    "constructor_standings": ("results", TEAM_STANDING_KEYS),
    "qualifying": ("results", QUALIFYING_KEYS),
    "circuits": ("races", ("circuitId",)),
}

# The text columns that the analyses parse into typed values.
TYPED_TEXT_COLUMNS = {
    "results": (
        *("position", "milliseconds"),
        *("fastestLap", "rank", "fastestLapTime", "fastestLapSpeed"),
    ),
    "races": ("date", "time"),
    "drivers": ("number", "dob"),
    "circuits": ("alt",),
}


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = (*FEATURE_TABLES, *OPTIONAL_TABLES),
) -> DataFrame:
    """Register the named tables as temporary views and report the size of each.

    A missing table triggers a warning and is listed with null counts.
    """
    tables = Archive(spark, data_dir).load(table_names)

    def register_view(name: str) -> tuple:
        if name not in tables:
            return name, False, None, None
        tables[name].createOrReplaceTempView(name)
        return name, True, tables[name].count(), len(tables[name].columns)

    schema = "table_name string, present boolean, row_count bigint, column_count int"
    return summary_table(
        spark, map_concurrently(spark, register_view, table_names), schema
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no match or multiple matches in each join of the feature job."""
    archive = Archive(spark, data_dir).require(*FEATURE_TABLES)
    audits = [
        audit_join(
            archive.raw(source, *join_keys), archive.raw(target, *join_keys), join_keys
        ).select(F.lit(target).alias("target"), "*")
        for target, (source, join_keys) in FEATURE_JOINS.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def audit_join(
    source: DataFrame, target: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row of join counts. Both sides are pre-aggregated by key to avoid fan-out."""
    source_counts = source.groupBy(*join_keys).agg(F.count("*").alias("uses"))
    target_counts = target.groupBy(*join_keys).agg(F.count("*").alias("partners"))

    def count_source_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("uses"))))

    return source_counts.join(target_counts, list(join_keys), "full").agg(
        count_source_rows(F.lit(True)).alias("source_rows"),
        count_source_rows(F.col("partners").isNull()).alias("unmatched_rows"),
        count_source_rows(F.col("partners") > 1).alias("ambiguous_rows"),
        F.count_if(F.col("partners") > 1).alias("repeated_keys"),
    )


def write_malformed_value_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``malformed_cells`` to the ``quarantine`` table, to be corrected at the source."""
    cells = malformed_cells(spark, data_dir)
    return write_parquet(
        cells, output_dir or scratch_folder(spark, "quality"), "quarantine"
    )


def malformed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-missing cell that cannot be parsed as its column's type."""
    archive = Archive(spark, data_dir).require(*TYPED_TEXT_COLUMNS)
    cells = [
        _find_malformed_cells(archive, *table_columns)
        for table_columns in TYPED_TEXT_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, cells)


def _find_malformed_cells(
    archive: Archive, table: str, columns: Sequence[str]
) -> DataFrame:
    column_types = TABLES[table].columns
    id_column = next(iter(column_types))

    def get_malformed_value(column: str) -> Column:
        return F.when(
            column_types[column].clean(F.col(column)).isNull(),
            clean_text(F.col(column)),
        )

    cells = unpivot_metrics(
        "column_name", {c: {"raw_value": get_malformed_value(c)} for c in columns}
    )
    return (
        archive.raw(table, id_column, *columns)
        .select(
            F.lit(table).alias("table_name"), F.col(id_column).alias("row_id"), cells
        )
        .filter(F.col("raw_value").isNotNull())
    )
