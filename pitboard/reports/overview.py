"""Data profiling for an archive: column summaries, birth dates, result codes and circuits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.features.entries import in_listed_races
from pitboard.operators.distributions import (
    describe,
    equal_width_histogram,
    estimate_quartiles,
    low_cardinality_quartiles,
    value_frequencies,
)
from pitboard.reports.totals import driver_totals, race_sizes
from pitboard.sources.archive import Archive, Source
from pitboard.sources.tables import summary_table

# Profiled columns of the results table. Lap times are in milliseconds.
MEASURES = ("laps", "fastestLap", "fastestLapTime", "fastestLapSpeed")

# Date column -> (table, join key, entry counts per key). Profiled as days since 1970-01-01.
DATE_SOURCES = {
    "dob": ("drivers", "driverId", driver_totals),
    "date": ("races", "raceId", race_sizes),
}


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles of result laps, speeds and dates.

    Null and infinite values are skipped per column. Dates have no standard deviation.
    """
    archive = Archive.of(spark, source).require("results", "drivers", "races")
    frequencies = value_frequencies(archive.table("results", *MEASURES))
    frequencies = frequencies.unionByName(_day_frequencies(archive, *DATE_SOURCES))
    column_names = _column_names_table(spark, *MEASURES, *DATE_SOURCES)
    return column_names.join(describe(frequencies), "column_name", "left").withColumns(
        {
            "n": F.zeroifnull("n"),
            "stddev": F.when(F.col("column_name").isin(*MEASURES), F.col("stddev")),
        }
    )


def approx_profile_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles of ``profile_columns`` in one pass, within 0.02% rank error.

    Laps, times and speeds use mergeable sketches. Dates stay exact, because their low cardinality
    keeps their frequency tables small.
    """
    archive = Archive.of(spark, source).require("results", "drivers", "races")
    measure_quartiles = estimate_quartiles(archive.table("results", *MEASURES))
    quartiles = measure_quartiles.unionByName(
        low_cardinality_quartiles(_day_frequencies(archive, *DATE_SOURCES))
    )
    return (
        _column_names_table(spark, *MEASURES, *DATE_SOURCES)
        .join(quartiles, "column_name", "left")
        .fillna({"n": 0})
    )


def dob_histogram(spark: SparkSession, source: Source, bins: int = 10) -> DataFrame:
    """Count entries by driver birth date, in equal-width bins of days since 1970-01-01."""
    archive = Archive.of(spark, source).require("results", "drivers")
    return equal_width_histogram(_day_frequencies(archive, "dob"), bins)


def position_text_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct result codes; all missing-value markers map to one null row."""
    return Archive.of(spark, source).table("results", "positionText").distinct()


def circuit_map(spark: SparkSession, source: Source) -> DataFrame:
    """Return each circuit's location and its number of races with results."""
    archive = Archive.of(spark, source).require("results", "races", "circuits")
    races = in_listed_races(archive.derived(race_sizes), archive)
    counts = races.groupBy("circuitId").agg(F.count("*").alias("num_races"))
    circuits = archive.table("circuits", "circuitId", "name", "country", "lat", "lng")
    return counts.join(circuits, "circuitId", "left").select(
        *circuits.columns, "num_races"
    )


def _column_names_table(spark: SparkSession, *columns: str) -> DataFrame:
    """Return one row per profiled column, so that a column without values is still reported."""
    return summary_table(spark, [[column] for column in columns], "column_name string")


def _day_frequencies(archive: Archive, *date_columns: str) -> DataFrame:
    """Count results per day for the given ``DATE_SOURCES`` columns."""

    def count_by_day(date_column: str) -> DataFrame:
        table, join_key, totals_fn = DATE_SOURCES[date_column]
        return (
            archive.derived(totals_fn)
            .join(archive.table(table, join_key, date_column).dropna(), join_key)
            .groupBy(
                F.lit(date_column).alias("column_name"),
                F.unix_date(date_column).alias("value"),
            )
            .agg(F.sum("entries").alias("entries"))
        )

    return reduce(DataFrame.unionByName, map(count_by_day, date_columns))
