"""Reconcile the published standings against totals recomputed from the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.features.entries import (
    DRIVER_STANDING_KEYS,
    in_listed_races,
    read_latest_records,
)
from pitboard.operators.joins import join_summary
from pitboard.sources.archive import Archive
from pitboard.sources.scratch import materialize

CAR_KEYS = ("raceId", "driverId", "constructorId")
POINTS_TOLERANCE = 0.001


def reconcile_driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare season-to-date points and wins with the published standing, per race and driver.

    Sprints add points but no wins, and amended rows use their latest version. The ``verdict`` is
    ``agrees``, ``differs``, or ``missing`` if there is no standing.
    """
    tables = ("results", "sprint_results", "races", "driver_standings")
    archive = Archive(spark, data_dir).require(*tables)
    weekend_totals = materialize(_race_weekend_points(archive), "weekends")

    round_keys = ["driverId", "year", "round"]
    cumulative_window = Window.partitionBy("driverId", "year").orderBy("round")
    running_totals = weekend_totals.groupBy(*round_keys).agg(
        F.sum(F.sum("points")).over(cumulative_window).alias("earned_points"),
        F.sum(F.sum("wins")).over(cumulative_window).alias("earned_wins"),
    )
    points_match = (
        F.abs(F.col("earned_points") - F.col("standing_points")) < POINTS_TOLERANCE
    )
    match_status = (
        F.when(F.isnull("standing_points"), "missing")
        .when(points_match & (F.col("earned_wins") == F.col("standing_wins")), "agrees")
        .otherwise("differs")
    )
    return join_summary(weekend_totals, running_totals, round_keys).select(
        *DRIVER_STANDING_KEYS,
        *("earned_points", "earned_wins", "standing_points", "standing_wins"),
        match_status.alias("verdict"),
    )


def _race_weekend_points(archive: Archive) -> DataFrame:
    """Return each driver's points (including sprints), wins and standing per race in ``races``."""
    results = read_latest_records(
        archive, "results", CAR_KEYS, points="points", position="position"
    )
    sprints = read_latest_records(archive, "sprint_results", CAR_KEYS, points="points")
    standing_columns = {"standing_points": "points", "standing_wins": "wins"}
    standings = read_latest_records(
        archive, "driver_standings", DRIVER_STANDING_KEYS, **standing_columns
    )
    weekend_totals = (
        results.unionByName(sprints, allowMissingColumns=True)
        .unionByName(standings, allowMissingColumns=True)
        .groupBy(*DRIVER_STANDING_KEYS)
        .agg(
            F.zeroifnull(F.sum("points")).alias("points"),
            F.count_if(F.col("position") == 1).alias("wins"),
            *(F.max(name).alias(name) for name in standing_columns),
        )
    )
    return in_listed_races(weekend_totals, archive).drop("circuitId", "race_name")
