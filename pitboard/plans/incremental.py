"""Persisted tables that are updated incrementally, one batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.features.careers import (
    count_entries,
    compute_form_from_runs,
    collect_runs,
    entries_to_runs,
)
from pitboard.features.entries import read_entries
from pitboard.operators.ranking import latest_per_key
from pitboard.seasons import DEFAULT_SEASONS
from pitboard.sources.archive import Archive
from pitboard.sources.keyed_table import KeyedTable
from pitboard.sources.schemas import TABLES
from pitboard.sources.scratch import materialize, scratch_folder, scratch_scope


class CurrentResults:
    """The latest version of each car's result, handling late, duplicate and amended records."""

    KEYS = ("raceId", "driverId", "constructorId")
    SCHEMA = (
        "raceId bigint, driverId bigint, constructorId bigint, resultId bigint, "
        "grid int, position int, positionOrder int, points double, statusId bigint"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, self.KEYS)

    def merge(self, raw_results: DataFrame) -> None:
        """Insert new keys, and update existing ones where the batch has a higher ``resultId``.

        The merge is idempotent and does not depend on how batches are split or ordered.
        """
        incoming = TABLES["results"].cleaned(raw_results, *self.table.schema.names)
        is_new_or_updated = F.col("stored").isNull() | (
            F.col("resultId") > F.col("stored.resultId")
        )
        with scratch_scope(self.table.spark):
            latest = self.table.with_stored(
                latest_per_key(incoming, self.KEYS, "resultId")
            )
            self.table.upsert(latest.filter(is_new_or_updated))

    def read(self) -> DataFrame:
        """Return one row per race, driver and team."""
        return self.table.read()


class IncompleteSeasonError(ValueError):
    """Raised when a reloaded season is missing some previously merged results."""


class SeasonalForm:
    """Each driver's form for the next race, updated incrementally by season.

    A driver's state holds the entry count and form of each of their seasons, from which their
    career form is derived. Any season with new results can therefore be merged again, whether it is
    the current one or a past one with late-arriving data, without any other season's results.
    """

    SCHEMA = (
        "driverId bigint, entries bigint, last_year int, next_form double, "
        "seasons array<struct<year: int, entries: bigint, form: double, last_id: bigint>>"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, ["driverId"])

    def last_season(self) -> int | None:
        """Return the latest season with stored results."""
        return self.table.read().agg(F.max("last_year")).first()[0]

    def update(self, entries: DataFrame, together_through: int) -> None:
        """Merge each season of ``entries`` that has new results, oldest first.

        The seasons up to ``together_through`` are batched into one upsert. A season may be absent,
        but one that is present must include all its results to date; otherwise nothing is merged.
        """
        pending_years = self._due_seasons(entries)
        batches = [[year for year in pending_years if year <= together_through]]
        batches += [[year] for year in pending_years if year > together_through]
        with scratch_scope(self.table.spark):
            runs = entries_to_runs(entries.filter(F.col("year").isin(pending_years)))
            season = F.struct(
                "year",
                count_entries("runs").alias("entries"),
                compute_form_from_runs("runs").alias("form"),
                F.array_max("runs.last_id").alias("last_id"),
            )
            season_runs = collect_runs(runs, "driverId", "year")
            seasons = materialize(
                season_runs.select("driverId", season.alias("season")), "seasons"
            )
            for years in filter(None, batches):
                self._merge(seasons.filter(F.col("season.year").isin(years)))

    def read(self) -> DataFrame:
        """Return one row per driver with at least one entry."""
        return self.table.read().drop("seasons")

    def _due_seasons(self, entries: DataFrame) -> list[int]:
        """Return the seasons with new results.

        Row ids increase in arrival order, so the last merged id is a season's high-water mark.
        """
        merged_stats = (
            self.table.read()
            .select(F.inline("seasons"))
            .groupBy("year")
            .agg(F.sum("entries").alias("merged"), F.max("last_id").alias("last_id"))
        )
        existing_count = F.count_if(F.col("resultId") <= F.col("last_id"))
        # The broadcast side has one row per year.
        seasons = (
            entries.join(F.broadcast(merged_stats), "year", "left")
            .groupBy("year")
            .agg(
                F.count("*") > existing_count,
                existing_count == F.zeroifnull(F.max("merged")),
            )
            .collect()
        )
        if incomplete_years := sorted(
            year for year, _, is_complete in seasons if not is_complete
        ):
            raise IncompleteSeasonError(
                f"the seasons {incomplete_years} differ from what was merged before"
            )
        return sorted(year for year, has_new_results, _ in seasons if has_new_results)

    def _merge(self, seasons: DataFrame) -> None:
        incoming = seasons.groupBy("driverId").agg(
            F.collect_list("season").alias("delivered")
        )
        years = F.col("delivered.year")
        unchanged_seasons = F.filter(
            "stored.seasons", lambda season: ~F.array_contains(years, season["year"])
        )
        all_seasons = F.sort_array(
            F.coalesce(F.concat(unchanged_seasons, "delivered"), "delivered")
        )
        state_columns = {
            "entries": count_entries("seasons"),
            "last_year": F.array_max("seasons.year"),
            "next_form": compute_form_from_runs("seasons"),
        }
        changes = self.table.with_stored(incoming).withColumn("seasons", all_seasons)
        self.table.upsert(changes.withColumns(state_columns))


def incremental_driver_form(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    first_load_through: int = DEFAULT_SEASONS.train[1],
) -> DataFrame:
    """Update the driver form stored in ``state_dir`` from an archive, and return it.

    The seasons through ``first_load_through`` are loaded in one batch. Each later one is merged
    separately, so an interrupted run resumes with the next. Unchanged seasons are only counted, and
    may be omitted from the archive.
    """
    archive = Archive(spark, data_dir).require("results", "races")
    form = SeasonalForm(spark, state_dir or scratch_folder(spark, "form"))
    form.update(read_entries(archive), first_load_through)
    return form.read()
