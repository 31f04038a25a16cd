"""Pre-race form and championship standing features for drivers and teams.

Histories are keyed by id and span seasons: the first round of a year carries over from the last
round of the previous year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.features.entries import (
    in_listed_races,
    filter_by_seasons,
    read_entries,
    read_results,
    with_driver_standing,
    with_team_standing,
)
from pitboard.operators.sequences import Decay, Previous, Smoothed, add_history_features
from pitboard.seasons import ENTRY_ORDER
from pitboard.sources.archive import Archive

# Each finish has 0.7 times the weight of the next. Newcomers default to a back-marker's form.
FORM_DECAY = Decay(alpha=0.3)
DEFAULT_FORM = 15.0

DRIVER_FORM = {"driver_form": Smoothed("positionOrder", FORM_DECAY, DEFAULT_FORM)}
TEAM_FORM = {"team_form": Smoothed("mean_finish", FORM_DECAY, DEFAULT_FORM)}
DRIVER_STANDING = {
    "driver_points_pre_race": Previous("points_ds", 0.0),
    "driver_pos_pre_race": Previous("position_ds", 20),
    "driver_wins_pre_race": Previous("wins_ds", 0),
}
TEAM_STANDING = {
    "constructor_points_pre_race": Previous("points_cs", 0.0),
    "constructor_pos_pre_race": Previous("position_cs", 10),
}


def read_team_races(archive: Archive, season_filter: Column | None = None) -> DataFrame:
    """Aggregate results to one row per team and known race, with ``cars`` and ``mean_finish``."""
    finishes = (
        filter_by_seasons(read_results(archive), archive, season_filter)
        .groupBy("constructorId", "raceId")
        .agg(F.count("*").alias("cars"), F.avg("positionOrder").alias("mean_finish"))
    )
    return in_listed_races(finishes, archive, season_filter)


def with_team_form(team_races: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``team_form`` over the team's races with a lower ``raceId``.

    Race ids are not necessarily chronological; use ``with_calendar_team_form`` for calendar order.
    """
    return add_history_features(
        team_races, ["constructorId", *extra_keys], ["raceId"], TEAM_FORM
    )


def with_calendar_team_form(
    team_races: DataFrame, **extra_features: Previous
) -> DataFrame:
    """Add ``team_form`` and any ``extra_features`` over the team's races in calendar order."""
    return add_history_features(
        team_races,
        ["constructorId"],
        ["year", "round", "raceId"],
        extra_features | TEAM_FORM,
    )


def driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean of the driver's earlier finishes for each entry."""
    entries = read_entries(Archive(spark, data_dir).require("results", "races"))
    return add_history_features(entries, ["driverId"], ENTRY_ORDER, DRIVER_FORM).select(
        "resultId", "raceId", "driverId", *DRIVER_FORM
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean finish per race and its weighted mean over earlier race ids."""
    team_races = read_team_races(Archive(spark, data_dir).require("results", "races"))
    return with_team_form(team_races).select(
        "constructorId", "raceId", "cars", "mean_finish", *TEAM_FORM
    )


def driver_pre_race_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with the driver's points, position and wins as of their previous entry."""
    archive = Archive(spark, data_dir).require("results", "races", "driver_standings")
    entries = read_entries(archive)
    df = with_driver_standing(entries, archive)
    return add_history_features(
        df, ["driverId"], ENTRY_ORDER, DRIVER_STANDING, outline=entries
    ).select("resultId", "raceId", "driverId", *DRIVER_STANDING)


def constructor_pre_race_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with the team's points and position as of the team's previous entry.

    For a team's second car the previous entry is the teammate's, which leaks the standing after
    the same race. ``leak_free_team_features`` lags by race instead.
    """
    archive = Archive(spark, data_dir).require(
        "results", "races", "constructor_standings"
    )
    entries = read_entries(archive)
    df = with_team_standing(entries, archive)
    return add_history_features(
        df, ["constructorId"], ENTRY_ORDER, TEAM_STANDING, outline=entries
    ).select("resultId", "raceId", "constructorId", *TEAM_STANDING)


def leak_free_team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standing and form per team and race, using only chronologically earlier races."""
    archive = Archive(spark, data_dir).require(
        "results", "races", "constructor_standings"
    )
    team_races = with_team_standing(read_team_races(archive), archive)
    return with_calendar_team_form(team_races, **TEAM_STANDING).select(
        "constructorId", "raceId", *TEAM_STANDING, *TEAM_FORM
    )
