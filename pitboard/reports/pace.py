"""Reports on when in a race fastest laps are set, and on best-lap speed trends by season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.features.entries import in_listed_races
from pitboard.functions.statistics import is_finite
from pitboard.operators.density import (
    EvaluationGrid,
    binned_density,
    density_peaks,
    kernel_density,
)
from pitboard.reports.totals import fastest_laps
from pitboard.sources.archive import Archive, Source
from pitboard.sources.scratch import materialize

LAP_GRID = EvaluationGrid(points=1000, margin=0.5)
CURVE_GRID = EvaluationGrid(points=500, include_end=False)
MODE_GRID = EvaluationGrid(points=1000)

# Bin width in km/h.
SPEED_BIN = 1 / 16


def fastest_lap_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lap number, race date and driver code of each race's fastest lap."""
    archive = Archive.of(spark, source).require("results", "races", "drivers")
    return (
        archive.derived(fastest_laps)
        .join(archive.table("races", "raceId", race_date="date"), "raceId", "left")
        .join(archive.table("drivers", "driverId", "code"), "driverId", "left")
        .select("resultId", "raceId", "race_date", "fastestLap", "code")
    )


def fastest_lap_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and proportion of fastest laps by lap number."""
    laps = _lap_numbers(Archive.of(spark, source))
    counts = laps.groupBy("lap").agg(F.count("*").alias("entries"))
    total = counts.agg(F.sum("entries")).scalar()
    return counts.withColumn("density", F.col("entries") / total)


def fastest_lap_density(
    spark: SparkSession, source: Source, grid: EvaluationGrid = LAP_GRID
) -> DataFrame:
    """Compute the kernel density estimate of fastest-lap numbers, including the tails."""
    laps = _lap_numbers(Archive.of(spark, source))
    return kernel_density(laps, "lap", grid).select("i", "x", "density")


def fastest_lap_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ``fastest_lap_density`` over the observed range only, as a histogram overlay."""
    return fastest_lap_density(spark, source, CURVE_GRID)


def max_speed_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum speed among each season's fastest laps."""
    archive = Archive.of(spark, source).require("results", "races")
    per_race = (
        archive.derived(fastest_laps)
        .groupBy("raceId")
        .agg(F.max("fastestLapSpeed").alias("speed"))
    )
    return (
        in_listed_races(per_race, archive)
        .groupBy("year")
        .agg(F.max("speed").alias("max_speed"))
    )


def mean_speed_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean best-lap speed across all cars in each season."""
    archive = Archive.of(spark, source).require("results", "races")
    per_race = (
        _finite_speeds(archive)
        .groupBy("raceId")
        .agg(F.count("*").alias("cars"), F.sum("speed").alias("total"))
    )
    return (
        in_listed_races(per_race, archive)
        .groupBy("year")
        .agg(
            F.sum("cars").alias("entries"),
            (F.sum("total") / F.sum("cars")).alias("mean_speed"),
        )
    )


def speeds_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each season's finite best-lap speeds as a frequency table rather than one list."""
    return speed_frequencies(season_speeds(spark, source))


def speed_density_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the kernel density estimate of best-lap speeds for each season."""
    return speed_densities(materialize(season_speeds(spark, source), "speeds"))


def approx_speed_density_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate ``speed_density_by_year`` in one binning pass, within 0.2% of each peak."""
    speeds = season_speeds(spark, source)
    return binned_density(speeds, "speed", SPEED_BIN, CURVE_GRID, ["year"]).drop(
        "entries"
    )


def speed_mode_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each season's modal best-lap speed: the peak of its kernel density estimate."""
    return speed_modes(materialize(season_speeds(spark, source), "speeds"))


def season_speeds(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``(year, speed)`` for every finite best-lap speed whose race is in ``races``."""
    archive = Archive.of(spark, source).require("results", "races")
    return in_listed_races(_finite_speeds(archive), archive).select("year", "speed")


def speed_frequencies(speeds: DataFrame) -> DataFrame:
    """Compute ``(year, speed, entries)`` from ``season_speeds``."""
    return speeds.groupBy("year", "speed").agg(F.count("*").alias("entries"))


def speed_densities(speeds: DataFrame) -> DataFrame:
    """Compute ``(year, i, x, density)`` from ``season_speeds``."""
    return kernel_density(speeds, "speed", CURVE_GRID, ["year"]).drop("entries")


def speed_modes(speeds: DataFrame) -> DataFrame:
    """Compute ``(year, entries, mode_speed, peak_density)`` from ``season_speeds``."""
    peaks = density_peaks(
        kernel_density(speeds, "speed", MODE_GRID, ["year"]), ["year"]
    )
    return peaks.withColumnsRenamed({"x": "mode_speed", "density": "peak_density"})


def _lap_numbers(archive: Archive) -> DataFrame:
    return (
        archive.derived(fastest_laps).select(F.col("fastestLap").alias("lap")).dropna()
    )


def _finite_speeds(archive: Archive) -> DataFrame:
    speeds = archive.table("results", "raceId", speed="fastestLapSpeed")
    return speeds.filter(is_finite(F.col("speed")))
