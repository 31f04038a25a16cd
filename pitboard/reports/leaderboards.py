"""All-time rankings of drivers, teams, nationalities and race outcomes.

Results are aggregated by id before names are joined, so only one row per driver or team is
shuffled regardless of skew. Ties are broken by the lower key. Rows with a null in any of a
ranking's name columns are dropped; many early drivers have no code, and ``keep_unnamed`` keeps them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.features.entries import with_status
from pitboard.functions.outcomes import POINTS_PLACES
from pitboard.operators.distributions import sketch_merge_group
from pitboard.operators.ranking import top_k
from pitboard.reports.totals import (
    FIRST_PLACE_COLUMNS,
    driver_totals,
    position_points,
    team_totals,
)
from pitboard.sources.archive import Archive, Source

ID_COLUMNS = {"drivers": "driverId", "constructors": "constructorId"}


def top_drivers_by_points(
    spark: SparkSession, source: Source, k: int = 20, keep_unnamed: bool = False
) -> DataFrame:
    """Return the top ``k`` drivers by career points, excluding sprints."""
    archive = Archive.of(spark, source).require("results", "drivers")
    drivers = archive.table("drivers", "driverId", "driverRef", "surname", "code")
    return _top_k_drivers(
        _select_measure(archive, driver_totals, "points"), drivers, k, keep_unnamed
    )


def top_constructors_by_points(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` teams by points, grouped by ``constructorRef``."""
    archive = Archive.of(spark, source).require("results", "constructors")
    points = _select_measure(archive, team_totals, "points")
    teams = _join_names(points, archive, "constructors", "constructorRef")
    return _top_k_by_group(teams, k, "points", "constructorRef")


def top_drivers_by_wins(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` drivers by wins, grouped by ``driverRef``."""
    archive = Archive.of(spark, source).require("results", "drivers")
    wins = _select_measure(archive, driver_totals, "wins")
    return _top_k_by_group(
        _join_names(wins, archive, "drivers", "driverRef"), k, "wins", "driverRef"
    )


def top_constructors_by_wins(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` teams by wins, grouped by ``constructorRef``."""
    archive = Archive.of(spark, source).require("results", "constructors")
    wins = _select_measure(archive, team_totals, "wins")
    teams = _join_names(wins, archive, "constructors", "constructorRef")
    return _top_k_by_group(teams, k, "wins", "constructorRef")


def top_drivers_by_fastest_laps(
    spark: SparkSession, source: Source, k: int = 20, keep_unnamed: bool = False
) -> DataFrame:
    """Return the top ``k`` drivers by number of fastest laps."""
    archive = Archive.of(spark, source).require("results", "drivers")
    drivers = archive.table("drivers", "driverId", "code", "driverRef")
    counts = _select_measure(archive, driver_totals, "num_fastest_laps")
    return _top_k_drivers(counts, drivers, k, keep_unnamed)


def top_drivers_by_poles(
    spark: SparkSession, source: Source, k: int = 20, keep_unnamed: bool = False
) -> DataFrame:
    """Return the top ``k`` drivers by number of starts from pole position."""
    archive = Archive.of(spark, source).require("results", "drivers")
    drivers = archive.table("drivers", "driverId", "code", "driverRef")
    return _top_k_drivers(
        _select_measure(archive, driver_totals, "num_poles"), drivers, k, keep_unnamed
    )


def points_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Sum points by driver and classified position."""
    archive = Archive.of(spark, source).require("results", "drivers")
    return _position_points(
        archive, _load_names(archive, "drivers", "driverRef", "code")
    )


def top_driver_points_breakdown(
    spark: SparkSession, source: Source, k: int = 20
) -> DataFrame:
    """Return the top scorers' points from positions one to ten, numbered in chart order.

    Only the top ``k`` drivers are broadcast, and only their rows reach the unpartitioned window.
    """
    archive = Archive.of(spark, source).require("results", "drivers")
    top_drivers = (
        top_drivers_by_points(spark, source, k)
        .groupBy("driverRef")
        .agg(F.min("place").alias("driver_place"))
    )
    matched_drivers = _load_names(archive, "drivers", "driverRef", "code").join(
        F.broadcast(top_drivers), "driverRef"
    )
    breakdown = _position_points(archive, matched_drivers)
    chart_order = Window.orderBy("driver_place", "position", "code")
    return breakdown.filter(F.col("position").between(1, POINTS_PLACES)).select(
        F.row_number().over(chart_order).alias("seq"),
        *("driver_place", "driverRef", "code", "position", "points"),
    )


def drivers_by_nationality(
    spark: SparkSession, source: Source, k: int = 20
) -> DataFrame:
    """Return the top ``k`` nationalities by number of drivers with a result."""
    archive = Archive.of(spark, source).require("results", "drivers")
    driver_ids = archive.derived(driver_totals).select("driverId")
    counts = (
        _join_names(driver_ids, archive, "drivers", "nationality")
        .groupBy("nationality")
        .agg(F.count("*").alias("num_drivers"))
    )
    return top_k(counts, k, "num_drivers", "nationality")


def drivers_by_status(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` result statuses by number of distinct drivers."""
    archive = Archive.of(spark, source).require("results", "statuses")
    counts = (
        with_status(archive.table("results", "statusId", "driverId"), archive)
        .filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count_distinct("driverId").alias("num_drivers"))
    )
    return top_k(counts, k, "num_drivers", "status")


def approx_distinct_drivers(
    spark: SparkSession, source: Source, sketch_bits: int = 15
) -> DataFrame:
    """Count entries and estimate distinct drivers for every nationality and result status.

    Statuses use HyperLogLog sketches, which shuffle one fixed-size summary per map task instead
    of every driver; 15 bits give a standard error of 0.6%. A driver has a single nationality, so
    that count is exact at no extra cost.
    """
    archive = Archive.of(spark, source).require("results", "drivers", "statuses")
    results = archive.table("results", "statusId", "driverId")
    nationality_counts = (
        _join_names(
            results.groupBy("driverId").count(), archive, "drivers", "nationality"
        )
        .groupBy(
            F.lit("nationality").alias("dimension"), F.col("nationality").alias("value")
        )
        .agg(F.sum("count").alias("entries"), F.count("*").alias("approx_drivers"))
    )
    sketch = F.hll_sketch_agg("driverId", sketch_bits).alias("sketch")
    sketches = (
        results.withColumn("group", sketch_merge_group(spark))
        .groupBy("statusId", "group")
        .agg(F.count("*").alias("entries"), sketch)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    status_counts = (
        with_status(sketches, archive)
        .filter(F.col("status").isNotNull())
        .groupBy(F.lit("status").alias("dimension"), F.col("status").alias("value"))
        .agg(F.sum("entries").alias("entries"), estimate.alias("approx_drivers"))
    )
    return nationality_counts.unionByName(status_counts)


def _load_names(archive: Archive, table: str, *name_columns: str) -> DataFrame:
    return archive.table(table, ID_COLUMNS[table], *name_columns).dropna()


def _join_names(
    totals: DataFrame, archive: Archive, table: str, *name_columns: str
) -> DataFrame:
    return totals.join(_load_names(archive, table, *name_columns), ID_COLUMNS[table])


def _select_measure(
    archive: Archive, totals_fn: Callable[[Archive], DataFrame], measure: str
) -> DataFrame:
    """Select the id and one measure. For first-place counts, drop ids whose count is zero."""
    totals = archive.derived(totals_fn)
    measure_df = totals.select(totals.columns[0], measure)
    return (
        measure_df.filter(F.col(measure) > 0)
        if measure in FIRST_PLACE_COLUMNS
        else measure_df
    )


def _top_k_by_group(
    totals: DataFrame, k: int, measure: str, group_key: str
) -> DataFrame:
    return top_k(
        totals.groupBy(group_key).agg(F.sum(measure).alias(measure)),
        k,
        measure,
        group_key,
    )


def _top_k_drivers(
    totals: DataFrame, drivers: DataFrame, k: int, keep_unnamed: bool
) -> DataFrame:
    """Rank ``(driverId, measure)`` rows, with the columns of ``drivers`` before the measure."""
    _, measure = totals.columns
    career_totals = (drivers if keep_unnamed else drivers.dropna()).join(
        totals, "driverId"
    )
    return top_k(career_totals, k, measure, "driverId")


def _position_points(archive: Archive, drivers: DataFrame) -> DataFrame:
    """Sum points by classified position and all columns of ``drivers`` except the id."""
    return (
        archive.derived(position_points)
        .join(drivers, "driverId")
        .groupBy(*drivers.drop("driverId").columns, "position")
        .agg(F.sum("points").alias("points"))
    )
