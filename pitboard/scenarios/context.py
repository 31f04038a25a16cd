"""Context tables for forecasts: available scenario options and driver and race comparisons.

None of them requires a model, and each reads only the source tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.features.entries import (
    read_races_with_results,
    read_entries,
    with_circuit,
    with_driver_ref,
)
from pitboard.features.history import (
    PASSABILITY,
    TRACK_HISTORY,
    circuit_passability,
    driver_track_history,
)
from pitboard.features.modeling import join_team_form, compute_split_team_form
from pitboard.features.momentum import DRIVER_FORM
from pitboard.functions.display import race_label
from pitboard.operators.distributions import unpivot_metrics
from pitboard.operators.joins import cross_join
from pitboard.operators.ranking import last_per_key, add_row_numbers
from pitboard.operators.sequences import add_history_features
from pitboard.scenarios.inputs import first_race_rows, latest_driver_rows
from pitboard.seasons import DEFAULT_SEASONS, ENTRY_ORDER, TEST, Seasons
from pitboard.sources.archive import Archive
from pitboard.sources.scratch import materialize


def scenario_options(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Return the race names and drivers available for forecasts, numbered in sorted order."""
    archive = Archive(spark, data_dir).require("results", "races", "drivers")
    entries = read_entries(archive, seasons.covers(TEST))
    drivers = with_driver_ref(entries.select("driverId").distinct(), archive)
    options = drivers.select(
        F.lit("driver").alias("kind"), F.col("driverRef").alias("value")
    )
    race_names = _race_titles(archive, seasons).select(F.lit("race"), "race_name")
    options = options.dropna().distinct().union(race_names)
    return add_row_numbers(
        materialize(options, "options"), ["value"], "seq", keys=["kind"]
    )


def race_overtake_index(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Return the first serving row and the overtake index for each available race name."""
    archive = Archive(spark, data_dir).require("results", "races", "circuits")
    races = with_circuit(
        first_race_rows(read_entries(archive, seasons.covers(TEST))), archive
    )
    return PASSABILITY.attach(
        races, circuit_passability(spark, data_dir, seasons)
    ).select("race_name", "resultId", "year", "round", "circuitRef", PASSABILITY.name)


def recent_results(
    spark: SparkSession,
    data_dir: str,
    count: int = 15,
    seasons: Seasons = DEFAULT_SEASONS,
) -> DataFrame:
    """Return each driver's last ``count`` serving-season results, labelled and oldest first."""
    archive = Archive(spark, data_dir).require("results", "races", "drivers")
    entries = with_driver_ref(read_entries(archive, seasons.covers(TEST)), archive)
    valid_entries = entries.filter(F.col("driverRef").isNotNull())
    oldest_first = Window.partitionBy("driverRef").orderBy(F.desc("recency"))
    return last_per_key(valid_entries, ["driverRef"], ENTRY_ORDER, count).select(
        "driverRef",
        F.row_number().over(oldest_first).alias("seq"),
        "resultId",
        race_label().alias("race_label"),
        "positionOrder",
    )


def selected_track_history(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Return track history per driver and race name, with the latest-race value forecasts use."""
    archive = Archive(spark, data_dir).require("results", "races", "drivers")
    entries = read_entries(archive, seasons.covers(TEST))
    history = materialize(
        driver_track_history(spark, data_dir, seasons), "track-history"
    )
    drivers = TRACK_HISTORY.attach(
        latest_driver_rows(with_driver_ref(entries, archive)), history
    )
    drivers = drivers.select(
        "driverRef", F.col(TRACK_HISTORY.name).alias("latest_history")
    )
    return (
        cross_join(drivers, _race_titles(archive, seasons))
        .join(history, list(TRACK_HISTORY.keys), "left")
        .select(
            *TRACK_HISTORY.keys,
            F.zeroifnull("entries").alias("past_entries"),
            TRACK_HISTORY.or_default().alias("selected_history"),
            "latest_history",
        )
    )


def form_comparison(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Return driver form, team form and circuit difficulty scores per driver and race name."""
    archive = Archive(spark, data_dir).require("results", "races", "drivers")
    entries = read_entries(archive, seasons.covers(TEST))
    entries_with_form = add_history_features(
        entries, ["driverId"], ENTRY_ORDER, DRIVER_FORM
    )
    latest_entries = latest_driver_rows(with_driver_ref(entries_with_form, archive))
    drivers = join_team_form(
        latest_entries, compute_split_team_form(archive, seasons, TEST)
    )
    overtake_indexes = circuit_passability(spark, data_dir, seasons)
    races = PASSABILITY.attach(_race_titles(archive, seasons), overtake_indexes)
    scores = {
        "Driver Avg Form": {"score": F.col("driver_form")},
        "Team Power": {"score": F.col("team_form")},
        "Circuit Difficulty": {"score": (1 - F.col(PASSABILITY.name)) * 10},
    }
    return cross_join(
        drivers.select("driverRef", "driver_form", "team_form"), races
    ).select("driverRef", "race_name", unpivot_metrics("metric", scores))


def _race_titles(archive: Archive, seasons: Seasons) -> DataFrame:
    return (
        read_races_with_results(archive, seasons.covers(TEST))
        .select("race_name")
        .dropna()
        .distinct()
    )
