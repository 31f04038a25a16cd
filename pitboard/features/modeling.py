"""Training and test tables: one row per entry, with features and labels.

Each split is computed independently, so form and standings reset in the first test season.
Both splits still share one query plan, with ``split`` included in every history's partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitboard.features import momentum
from pitboard.features.entries import (
    ENTRY_IDS,
    TEAM_STANDING_KEYS,
    read_entries,
    with_circuit,
    with_driver_standing,
    with_labels,
    with_names,
    with_team_standing,
)
from pitboard.features.history import with_history, with_past_history
from pitboard.functions.outcomes import finish_labels
from pitboard.operators.joins import join_summary
from pitboard.operators.ranking import first_per_key
from pitboard.operators.sequences import add_history_features
from pitboard.seasons import ENTRY_ORDER, SPLITS, TRAIN, Seasons
from pitboard.session import run_concurrently
from pitboard.sources.archive import Archive
from pitboard.sources.scratch import materialize
from pitboard.sources.sizing import run_with_bounded_tasks

# The model inputs, in the order of the feature vector.
FEATURES = (
    "grid",
    "driver_form",
    "driver_track_history",
    "team_form",
    "team_history",
    "circuit_passability",
    "driver_points_pre_race",
    "driver_pos_pre_race",
)

# Schema of the stored training and test tables.
MODELING_COLUMNS = {
    "split": "string",
    **dict.fromkeys(ENTRY_IDS, "bigint"),
    "year": "int",
    "round": "int",
    "race_name": "string",
    "circuitRef": "string",
    "alt": "double",
    "driverRef": "string",
    "constructor_name": "string",
    "grid": "int",
    "positionOrder": "int",
    "qualifying_pos": "int",
    "grid_penalty": "int",
    "driver_points_pre_race": "double",
    "driver_pos_pre_race": "int",
    "driver_form": "double",
    "team_form": "double",
    "constructor_points_pre_race": "double",
    "top3": "int",
    "top10": "int",
    "DNF": "int",
    "pos_gain_loss": "int",
}

MODEL_INPUT_TABLES = ("results", "races", "drivers", "constructors", "driver_standings")

DRIVER_FEATURES = momentum.DRIVER_STANDING | momentum.DRIVER_FORM


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(df["split"] == split)


def read_split_entries(archive: Archive, seasons: Seasons, *splits: str) -> DataFrame:
    """Read the entries of the given splits and add a ``split`` column."""
    return read_entries(archive, seasons.covers(*splits)).withColumn(
        "split", seasons.split()
    )


def compute_split_team_form(
    archive: Archive, seasons: Seasons, *splits: str
) -> DataFrame:
    """Compute ``team_form`` per team and race, independently for each of the given splits."""
    team_races = momentum.read_team_races(archive, seasons.covers(*splits))
    return momentum.with_team_form(
        team_races.withColumn("split", seasons.split()), ["split"]
    )


def join_team_form(
    entries: DataFrame, team_races: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join ``team_form`` and any ``extra_cols`` onto the entries by race and team."""
    form_df = team_races.select(*TEAM_STANDING_KEYS, "team_form", *extra_cols)
    return join_summary(entries, form_df, TEAM_STANDING_KEYS)


def build_modeling_table(archive: Archive, seasons: Seasons) -> DataFrame:
    """Build the modeling table for both splits, with all ``MODELING_COLUMNS``.

    Team form and standings are added in a single join, because consecutive joins on the same keys
    would prevent splitting skewed partitions. String columns join last to reduce shuffle size.
    """
    entries = read_split_entries(archive, seasons, *SPLITS)
    season_filter = seasons.covers(*SPLITS)
    df, team_races = _compute_driver_and_team_momentum(
        entries, archive, seasons, *SPLITS
    )
    team_races = with_team_standing(team_races, archive, season_filter)
    df = join_team_form(df, team_races, "points_cs", "position_cs")
    team_keys = ["constructorId", "split"]
    df = add_history_features(
        df, team_keys, ENTRY_ORDER, momentum.TEAM_STANDING, outline=entries
    )
    df = with_circuit(
        with_names(with_labels(df, archive, season_filter), archive), archive
    )
    return df.select(*MODELING_COLUMNS)


def with_training_history(modeling_df: DataFrame) -> DataFrame:
    """Add historical averages fitted on the training split to every row.

    A training row's averages include its own result; test rows never contribute.
    """
    return with_history(modeling_df, filter_by_split(modeling_df, TRAIN))


def build_model_inputs(archive: Archive, seasons: Seasons, *splits: str) -> DataFrame:
    """Build names, ``FEATURES`` and labels for the given splits from ``MODEL_INPUT_TABLES``."""
    archive.require(*MODEL_INPUT_TABLES)
    return run_with_bounded_tasks(
        archive, lambda: _build_model_inputs(archive, seasons, *splits), "inputs"
    )


def _build_model_inputs(archive: Archive, seasons: Seasons, *splits: str) -> DataFrame:
    archive = archive.columnar(*MODEL_INPUT_TABLES)
    entries = read_split_entries(archive, seasons, *splits)
    df, team_races = _compute_driver_and_team_momentum(
        entries, archive, seasons, *splits
    )
    df = with_names(join_team_form(df, team_races), archive).select(
        *("split", *ENTRY_ORDER, "race_name", "driverRef", "constructor_name", "grid"),
        *("driver_form", "team_form", "driver_points_pre_race", "driver_pos_pre_race"),
    )
    if TRAIN in splits:
        df = with_training_history(materialize(df, "entries"))
    else:
        # The averages need only the names and finishes of the training seasons, not their form.
        df = with_history(
            df, with_names(read_split_entries(archive, seasons, TRAIN), archive)
        )
    return df.withColumns(finish_labels())


def build_leak_free_inputs(archive: Archive) -> DataFrame:
    """Build ``FEATURES`` for all seasons without target leakage from an entry's own race."""
    archive = archive.columnar(*MODEL_INPUT_TABLES)
    entries = read_entries(archive)
    standings = with_driver_standing(entries, archive)
    entry_features = add_history_features(
        standings, ["driverId"], ENTRY_ORDER, DRIVER_FEATURES, outline=entries
    )

    # Only a driver's first entry in a round is leak-free, so reuse its features for the others.
    keys = ["driverId", "year", "round"]
    pre_round_features = first_per_key(entry_features, keys, ENTRY_ORDER).select(
        *keys, *DRIVER_FEATURES
    )
    df = join_summary(entries, pre_round_features, keys)
    df = join_team_form(
        df, momentum.with_calendar_team_form(momentum.read_team_races(archive))
    )
    return with_past_history(with_names(df, archive)).select(*ENTRY_ORDER, *FEATURES)


def _compute_driver_and_team_momentum(
    entries: DataFrame, archive: Archive, seasons: Seasons, *splits: str
) -> list[DataFrame]:
    """Concurrently compute driver standing and form per entry, and team form per team and race."""
    df = with_driver_standing(entries, archive, seasons.covers(*splits))
    driver_keys = ["driverId", "split"]
    return run_concurrently(
        archive.spark,
        lambda: add_history_features(
            df, driver_keys, ENTRY_ORDER, DRIVER_FEATURES, outline=entries
        ),
        lambda: compute_split_team_form(archive, seasons, *splits),
    )
