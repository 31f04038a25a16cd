"""Streaming tables built from raw race results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.features.careers import (
    RUNS_TYPE,
    count_entries,
    compute_form_from_runs,
    collect_runs,
    entries_to_runs,
)
from pitboard.features.entries import (
    ENTRY_IDS,
    in_listed_races,
    with_names,
    with_race_name,
    with_status,
)
from pitboard.functions.moments import SUMMARY_TYPE, Moments
from pitboard.functions.outcomes import did_not_finish, finish_labels, places_gained
from pitboard.sources.archive import Archive
from pitboard.sources.keyed_table import KeyedTable
from pitboard.sources.schemas import TABLES
from pitboard.streaming.feeds import LiveTable, appended, merged, upserted

PASSABILITY_SCHEMA = (
    "year int, race_name string, entries bigint, circuit_passability double, variance double, "
    f"gain {SUMMARY_TYPE}"
)
FORM_SCHEMA = f"driverId bigint, entries bigint, last_resultId bigint, next_form double, runs {RUNS_TYPE}"


def clean_results(
    raw_results: DataFrame, archive: Archive, output_dir: str
) -> LiveTable:
    """Clean incoming results, enrich them with names and outcome labels, and append them."""
    archive.require("races", "drivers", "constructors", "statuses")
    columns = (*ENTRY_IDS, "statusId", "grid", "position", "positionOrder")
    results_df = TABLES["results"].cleaned(
        raw_results, *columns, fastest_lap_ms="fastestLapTime"
    )
    enriched_df = with_status(
        with_names(with_race_name(results_df, archive), archive), archive
    )
    labelled_df = enriched_df.withColumns(
        {**finish_labels(), "DNF": did_not_finish()}
    ).select(
        *("resultId", "year", "race_name", "driverRef", "constructor_name"),
        *(
            "position",
            "positionOrder",
            "fastest_lap_ms",
            "top3",
            "top10",
            "DNF",
            "pos_gain_loss",
        ),
    )
    return appended(labelled_df, output_dir)


def driver_totals(raw_results: DataFrame, output_dir: str) -> LiveTable:
    """Aggregate and upsert each driver's career entries, points, wins, poles and fastest laps."""
    columns = ("driverId", "points", "position", "grid", "rank")
    totals_df = (
        TABLES["results"]
        .cleaned(raw_results, *columns)
        .groupBy("driverId")
        .agg(
            F.count("*").alias("entries"),
            F.sum("points").alias("points"),
            F.count_if(F.col("position") == 1).alias("wins"),
            F.count_if(F.col("grid") == 1).alias("poles"),
            F.count_if(F.col("rank") == 1).alias("fastest_laps"),
        )
    )
    return upserted(totals_df, output_dir, ["driverId"])


def season_passability(
    raw_results: DataFrame, archive: Archive, output_dir: str
) -> LiveTable:
    """Maintain the mean (overtake index) and variance of places gained per season and race name."""
    archive.require("races")
    keys = ["year", "race_name"]
    gain_moments = Moments("gain")

    def compute_passability_updates(
        batch_df: DataFrame, table: KeyedTable
    ) -> DataFrame:
        per_race_df = batch_df.groupBy("raceId").agg(gain_moments.partial)
        enriched_df = in_listed_races(
            per_race_df, archive.reopen(), F.col("race_name").isNotNull()
        )
        return (
            table.with_stored(enriched_df.groupBy(*keys).agg(gain_moments.pooled))
            .select(*keys, F.explode(F.array("gain", "stored.gain")).alias("gain"))
            .groupBy(*keys)
            .agg(
                gain_moments.count.alias("entries"),
                gain_moments.mean.alias("circuit_passability"),
                gain_moments.variance.alias("variance"),
                gain_moments.pooled,
            )
        )

    gains_df = raw_results.select("raceId", places_gained().alias("gain"))
    return merged(
        gains_df, output_dir, PASSABILITY_SCHEMA, keys, compute_passability_updates
    ).hiding("gain")


def next_race_form(
    raw_results: DataFrame, archive: Archive, output_dir: str
) -> LiveTable:
    """Maintain each driver's form for the next race, handling late and out-of-order results.

    A late result changes the weight of every older result, so a running mean is not enough. The
    state stores each driver's full finish history, and each micro-batch recomputes affected drivers.
    """
    archive.require("races")

    def compute_form_updates(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
        new_runs_df = collect_runs(
            entries_to_runs(in_listed_races(batch_df, archive.reopen())), "driverId"
        )
        combined_runs = F.inline(F.coalesce(F.concat("stored.runs", "runs"), "runs"))
        state_columns = {
            "entries": count_entries("runs"),
            "last_resultId": F.element_at("runs", -1)["last_id"],
            "next_form": compute_form_from_runs("runs"),
        }
        careers_df = collect_runs(
            table.with_stored(new_runs_df).select("driverId", combined_runs), "driverId"
        )
        return careers_df.withColumns(state_columns)

    finishes_df = raw_results.select("resultId", "raceId", "driverId", "positionOrder")
    return merged(
        finishes_df, output_dir, FORM_SCHEMA, ["driverId"], compute_form_updates
    ).hiding("runs")
