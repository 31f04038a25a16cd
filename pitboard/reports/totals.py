"""Base aggregates of the results table, shared by several reports.

A report selects only the measures it needs, and the optimizer prunes the others down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.sources.archive import Archive

# Measure name -> results column. Each measure counts the rows where its column equals 1.
FIRST_PLACE_COLUMNS = {
    "wins": "position",
    "num_poles": "grid",
    "num_fastest_laps": "rank",
}


def driver_totals(archive: Archive) -> DataFrame:
    """Aggregate entries, points and ``FIRST_PLACE_COLUMNS`` counts by driver."""
    return _aggregate_totals(archive, "driverId")


def team_totals(archive: Archive) -> DataFrame:
    """Aggregate entries, points and ``FIRST_PLACE_COLUMNS`` counts by team."""
    return _aggregate_totals(archive, "constructorId")


def race_sizes(archive: Archive) -> DataFrame:
    """Count the entries in each race that has results."""
    return (
        archive.table("results", "raceId")
        .groupBy("raceId")
        .agg(F.count("*").alias("entries"))
    )


def position_points(archive: Archive) -> DataFrame:
    """Sum points by driver and classified position."""
    classified = archive.table("results", "driverId", "position", "points").dropna()
    return classified.groupBy("driverId", "position").agg(
        F.sum("points").alias("points")
    )


def fastest_laps(archive: Archive) -> DataFrame:
    """Return the results with the fastest lap of their race."""
    columns = ("resultId", "raceId", "driverId", "fastestLap", "fastestLapSpeed")
    return (
        archive.table("results", "rank", *columns)
        .filter(F.col("rank") == 1)
        .drop("rank")
    )


def _aggregate_totals(archive: Archive, group_key: str) -> DataFrame:
    first_place_counts = (
        F.count_if(F.col(column) == 1).alias(name)
        for name, column in FIRST_PLACE_COLUMNS.items()
    )
    return (
        archive.table("results", group_key, "points", *FIRST_PLACE_COLUMNS.values())
        .groupBy(group_key)
        .agg(
            F.count("*").alias("entries"),
            F.sum("points").alias("points"),
            *first_place_counts,
        )
    )
