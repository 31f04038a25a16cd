"""Overtake counts derived from car positions after each lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.operators.inversions import count_inversions
from pitboard.sources.archive import Archive

CAR_LAP = ("raceId", "driverId", "lap")


def on_track_overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-track and pit-stop passes for every race in ``races`` that has lap records.

    A pass is two drivers whose order is reversed from one lap to the next. It is a pit pass if
    either stopped on one of those two laps; without ``has_pit_data`` none can be detected.
    Conflicting records resolve to the best position, and no comparison spans a missing lap.
    """
    archive = Archive(spark, data_dir).require("lap_times", "pit_stops", "races")
    laps = archive.table("lap_times", *CAR_LAP, "position")
    stops = archive.table("pit_stops", *CAR_LAP)
    count_exprs = {
        "all_passes": F.count("*"),
        "track_passes": F.count_if(F.isnull("near_stop")),
    }
    passes = (
        count_inversions(
            _lap_position_changes(laps, stops),
            ["raceId", "lap"],
            "before",
            "after",
            count_exprs,
        )
        .groupBy("raceId")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    races_with_stops = stops.select(
        "raceId", F.lit(True).alias("has_pit_data")
    ).distinct()
    return (
        archive.table("races", "raceId", "year", "circuitId")
        .join(laps.select("raceId").distinct(), "raceId")
        .join(passes, "raceId", "left")
        .join(races_with_stops, "raceId", "left")
        .select(
            *("raceId", "year", "circuitId"),
            F.zeroifnull("track_passes").alias("track_passes"),
            F.zeroifnull(F.col("all_passes") - F.col("track_passes")).alias(
                "pit_passes"
            ),
            F.isnotnull("has_pit_data").alias("has_pit_data"),
        )
    )


def _lap_position_changes(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Return each car's position ``before`` and ``after`` a lap, with a ``near_stop`` flag.

    Each record is exploded to its own lap and the next, so one aggregation aligns consecutive laps.
    """
    records = laps.unionByName(
        stops.withColumn("stopped", F.lit(True)), allowMissingColumns=True
    )
    lap = F.col("lap").cast("bigint")
    is_next = F.col("is_next") == 1
    return (
        records.select(
            *("raceId", "driverId", "position", "stopped"),
            F.posexplode(F.array(lap, lap + 1)).alias("is_next", "lap"),
        )
        .groupBy(*CAR_LAP)
        .agg(
            F.min(F.when(is_next, F.col("position"))).alias("before"),
            F.min(F.when(~is_next, F.col("position"))).alias("after"),
            F.max("stopped").alias("near_stop"),
        )
        .dropna(subset=["before", "after"])
    )
