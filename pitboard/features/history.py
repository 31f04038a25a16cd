"""Historical averages per race name, per driver and race name, and per team.

They are keyed by cleaned names rather than ids, so entities with the same name are aggregated
together and a null name never matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.features.entries import (
    in_listed_races,
    read_entries,
    read_results,
    with_driver_ref,
    with_names,
    with_team_name,
)
from pitboard.operators.joins import join_summary
from pitboard.seasons import DEFAULT_SEASONS, TRAIN, Seasons
from pitboard.session import map_concurrently
from pitboard.sources.archive import Archive
from pitboard.sources.scratch import materialize


@dataclass(frozen=True)
class HistoryMean:
    """The mean of the expression ``measure`` per ``keys``, with a default for unseen keys."""

    name: str
    keys: tuple[str, ...]
    measure: str
    default: float

    def subtotals(self, entries: DataFrame, *keys: str) -> DataFrame:
        """Aggregate the row count (``entries``) and sum of the measure (``total``) by ``keys``."""
        return entries.groupBy(*keys).agg(
            F.count("*").alias("entries"), F.sum(F.expr(self.measure)).alias("total")
        )

    def combine(self, subtotals: DataFrame) -> DataFrame:
        """Build the lookup table ``(*keys, entries, name)`` from subtotals with the key columns."""
        mean = F.sum("total") / F.sum("entries")
        return (
            subtotals.dropna(subset=self.keys)
            .groupBy(*self.keys)
            .agg(F.sum("entries").alias("entries"), mean.alias(self.name))
        )

    def fit(self, entries: DataFrame) -> DataFrame:
        """Build the lookup table ``(*keys, entries, name)`` from entries with the key columns."""
        return self.combine(self.subtotals(entries, *self.keys))

    def attach(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join the mean from ``lookup`` onto ``df``, using the default for unmatched keys."""
        joined = join_summary(df, lookup.select(*self.keys, self.name), self.keys)
        return joined.withColumn(self.name, self.or_default())

    def attach_past(self, df: DataFrame, entries: DataFrame) -> DataFrame:
        """Add the mean over earlier rounds of ``entries``, which must include the rows of ``df``.

        Pre-aggregating by round limits each window to one row per round, even for hot keys.
        """
        round_keys = [*self.keys, "year", "round"]
        prior_rounds_window = (
            Window.partitionBy(*self.keys)
            .orderBy("year", "round")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        mean = F.sum("total").over(prior_rounds_window) / F.sum("entries").over(
            prior_rounds_window
        )
        round_totals = self.subtotals(entries.dropna(subset=self.keys), *round_keys)
        joined = join_summary(
            df, round_totals.select(*round_keys, mean.alias(self.name)), round_keys
        )
        return joined.withColumn(self.name, self.or_default())

    def or_default(self) -> Column:
        """Return the joined mean, falling back to the default when it is null."""
        return F.coalesce(self.name, F.lit(self.default))


PASSABILITY = HistoryMean(
    "circuit_passability", ("race_name",), "grid - positionOrder", 0.0
)
TRACK_HISTORY = HistoryMean(
    "driver_track_history", ("driverRef", "race_name"), "positionOrder", 12.0
)
TEAM_HISTORY = HistoryMean("team_history", ("constructor_name",), "positionOrder", 12.0)
HISTORY_MEANS = (PASSABILITY, TRACK_HISTORY, TEAM_HISTORY)


def with_history(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the three historical averages, fitted on the entries in ``history``.

    The lookup tables are materialized so they are not recomputed each time the result is read.
    """
    lookups = map_concurrently(
        df.sparkSession,
        lambda mean: materialize(mean.fit(history), mean.name),
        HISTORY_MEANS,
    )
    for mean, lookup in zip(HISTORY_MEANS, lookups, strict=True):
        df = mean.attach(df, lookup)
    return df


def with_past_history(entries: DataFrame) -> DataFrame:
    """Add the three historical averages, using only the rounds before each entry."""
    df = entries = materialize(entries, "entries")
    for mean in HISTORY_MEANS:
        df = mean.attach_past(df, entries)
    return df


def circuit_passability(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Compute the overtake index: mean positions gained per race name in the training seasons."""
    archive = Archive(spark, data_dir).require("results", "races")
    race_totals = PASSABILITY.subtotals(read_results(archive), "raceId")
    return PASSABILITY.combine(
        in_listed_races(race_totals, archive, seasons.covers(TRAIN))
    )


def driver_track_history(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Compute the mean finishing position per driver and race name in the training seasons."""
    archive = Archive(spark, data_dir).require("results", "races", "drivers")
    entries = read_entries(archive, seasons.covers(TRAIN))
    driver_totals = TRACK_HISTORY.subtotals(entries, "driverId", "race_name")
    return TRACK_HISTORY.combine(with_driver_ref(driver_totals, archive))


def team_history(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Compute the mean finishing position per team in the training seasons."""
    archive = Archive(spark, data_dir).require("results", "races", "constructors")
    team_totals = TEAM_HISTORY.subtotals(
        read_entries(archive, seasons.covers(TRAIN)), "constructorId"
    )
    return TEAM_HISTORY.combine(with_team_name(team_totals, archive))


def leak_free_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three historical averages for each entry from earlier rounds only."""
    archive = Archive(spark, data_dir).require(
        "results", "races", "drivers", "constructors"
    )
    entries = with_names(read_entries(archive), archive).select(
        *("resultId", "year", "round", "grid", "positionOrder"),
        *("race_name", "driverRef", "constructor_name"),
    )
    return with_past_history(entries).select(
        "resultId", *(mean.name for mean in HISTORY_MEANS)
    )
