"""Readers and enrichment joins for race entries. An entry is one car in one race.

Each ``with_*`` step neither drops nor adds rows, so a job can compose just the steps it needs and
avoid reading other tables. ``season_filter`` is a predicate on ``year`` that the input rows must
already satisfy; it lets a step skip the other seasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.functions.outcomes import did_not_finish, finish_labels
from pitboard.operators.joins import join_summary, semi_join
from pitboard.operators.ranking import latest_per_key
from pitboard.seasons import DEFAULT_SEASONS, Seasons
from pitboard.sources.archive import Archive
from pitboard.sources.schemas import FEATURE_TABLES, TABLES
from pitboard.sources.sizing import run_with_bounded_tasks

ENTRY_IDS = ("resultId", "raceId", "driverId", "constructorId")

# Join keys between entries and the tables that can contain amended rows.
QUALIFYING_KEYS = ("raceId", "driverId", "constructorId")
DRIVER_STANDING_KEYS = ("raceId", "driverId")
TEAM_STANDING_KEYS = ("raceId", "constructorId")


def read_results(archive: Archive, *extra_cols: str) -> DataFrame:
    """Read each result's ids, grid slot and finishing position, plus any cleaned ``extra_cols``."""
    return archive.table(
        "results", *ENTRY_IDS, "statusId", "grid", "positionOrder", *extra_cols
    )


def in_listed_races(
    df: DataFrame, archive: Archive, season_filter: Column | None = None
) -> DataFrame:
    """Inner join to the races matching ``season_filter``, adding their calendar columns."""
    races = archive.table(
        "races", "raceId", "year", "round", "circuitId", race_name="name"
    )
    return df.join(
        races if season_filter is None else races.filter(season_filter), "raceId"
    )


def filter_by_seasons(
    df: DataFrame, archive: Archive, season_filter: Column | None
) -> DataFrame:
    """Filter to races matching ``season_filter``, if given, to prune rows before aggregation."""
    if season_filter is None:
        return df
    races = archive.table("races", "raceId", "year").filter(season_filter)
    return semi_join(df, races.select("raceId"))


def read_latest_records(
    archive: Archive,
    table: str,
    keys: Sequence[str],
    season_filter: Column | None = None,
    **aliases: str,
) -> DataFrame:
    """Read ``table`` deduplicated on ``keys``, keeping the latest record by row id."""
    row_id = TABLES[table].row_id
    df = filter_by_seasons(
        archive.table(table, row_id, *keys, **aliases), archive, season_filter
    )
    return latest_per_key(df, keys, row_id).drop(row_id)


def read_entries(archive: Archive, season_filter: Column | None = None) -> DataFrame:
    """Read the results of known races with ``year``, ``round``, ``circuitId`` and ``race_name``."""
    return in_listed_races(read_results(archive), archive, season_filter)


def read_races_with_results(
    archive: Archive, season_filter: Column | None = None
) -> DataFrame:
    """Return one row per race in the races table that has at least one result."""
    return in_listed_races(
        archive.table("results", "raceId").distinct(), archive, season_filter
    )


def with_race_name(df: DataFrame, archive: Archive) -> DataFrame:
    """Add ``year`` and ``race_name``."""
    return df.join(
        archive.table("races", "raceId", "year", race_name="name"), "raceId", "left"
    )


def with_driver_ref(df: DataFrame, archive: Archive) -> DataFrame:
    """Add ``driverRef``."""
    return df.join(
        archive.table("drivers", "driverId", "driverRef"), "driverId", "left"
    )


def with_team_name(df: DataFrame, archive: Archive) -> DataFrame:
    """Add ``constructor_name``."""
    teams = archive.table("constructors", "constructorId", constructor_name="name")
    return df.join(teams, "constructorId", "left")


def with_names(df: DataFrame, archive: Archive) -> DataFrame:
    """Add ``driverRef`` and ``constructor_name``."""
    return with_team_name(with_driver_ref(df, archive), archive)


def with_status(df: DataFrame, archive: Archive) -> DataFrame:
    """Add ``status``."""
    return df.join(archive.table("statuses", "statusId", "status"), "statusId", "left")


def with_circuit(df: DataFrame, archive: Archive) -> DataFrame:
    """Add ``circuitRef`` and ``alt``."""
    circuits = archive.table("circuits", "circuitId", "circuitRef", "alt")
    return df.join(circuits, "circuitId", "left")


def with_qualifying(
    df: DataFrame, archive: Archive, season_filter: Column | None = None
) -> DataFrame:
    """Add ``qualifying_pos``."""
    qualifying = read_latest_records(
        archive, "qualifying", QUALIFYING_KEYS, season_filter, qualifying_pos="position"
    )
    return join_summary(df, qualifying, QUALIFYING_KEYS)


def with_driver_standing(
    df: DataFrame, archive: Archive, season_filter: Column | None = None
) -> DataFrame:
    """Add the driver's standing after the race: ``points_ds``, ``position_ds``, ``wins_ds``."""
    aliases = {"points_ds": "points", "position_ds": "position", "wins_ds": "wins"}
    standings = read_latest_records(
        archive, "driver_standings", DRIVER_STANDING_KEYS, season_filter, **aliases
    )
    return join_summary(df, standings, DRIVER_STANDING_KEYS)


def with_team_standing(
    df: DataFrame, archive: Archive, season_filter: Column | None = None
) -> DataFrame:
    """Add the team's standing after the race: ``points_cs``, ``position_cs``, ``wins_cs``."""
    aliases = {"points_cs": "points", "position_cs": "position", "wins_cs": "wins"}
    standings = read_latest_records(
        archive, "constructor_standings", TEAM_STANDING_KEYS, season_filter, **aliases
    )
    return join_summary(df, standings, TEAM_STANDING_KEYS)


def with_labels(
    df: DataFrame, archive: Archive, season_filter: Column | None = None
) -> DataFrame:
    """Add the outcome labels and the grid penalty.

    A missing qualifying position defaults to the grid slot.
    """
    qualifying_pos = F.coalesce("qualifying_pos", "grid")
    return with_status(
        with_qualifying(df, archive, season_filter), archive
    ).withColumns(
        {
            **finish_labels(),
            "DNF": did_not_finish(),
            "qualifying_pos": qualifying_pos,
            "grid_penalty": F.col("grid") - qualifying_pos,
        }
    )


def race_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries with race, circuit, names, status, qualifying and post-race standings."""
    archive = Archive(spark, data_dir).require(*FEATURE_TABLES)
    return run_with_bounded_tasks(
        archive, lambda: _read_enriched_entries(archive), "entries"
    )


def entry_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's podium, top-ten and DNF labels, grid penalty and positions gained."""
    archive = Archive(spark, data_dir).require("results", "statuses", "qualifying")
    return with_labels(read_results(archive), archive).select(
        "resultId",
        "top3",
        "top10",
        "DNF",
        "qualifying_pos",
        "grid_penalty",
        "pos_gain_loss",
    )


def race_calendar(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Return each race with its parsed date and start time, circuit and modeling split."""
    archive = Archive(spark, data_dir).require("races", "circuits")
    aliases = {"race_name": "name", "race_date": "date", "start_ms": "time"}
    races = archive.table("races", "raceId", "year", "round", "circuitId", **aliases)
    return with_circuit(races, archive).select(
        *("raceId", "year", "round", *aliases, "circuitId", "circuitRef", "alt"),
        seasons.split().alias("split"),
    )


def _read_enriched_entries(archive: Archive) -> DataFrame:
    """Read and enrich entries, joining race and string columns last to reduce shuffle size."""
    df = read_results(archive)
    for step in (with_qualifying, with_driver_standing, with_team_standing):
        df = step(df, archive)
    for step in (with_names, in_listed_races, with_circuit, with_status):
        df = step(df, archive)
    return df.select(
        *ENTRY_IDS,
        *("year", "round", "race_name", "circuitRef", "alt"),
        *(
            "driverRef",
            "constructor_name",
            "status",
            "grid",
            "positionOrder",
            "qualifying_pos",
        ),
        *("points_ds", "position_ds", "wins_ds", "points_cs", "position_cs", "wins_cs"),
    )
