"""Streaming table built from raw driver standings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.features.entries import in_listed_races
from pitboard.operators.ranking import last_per_key
from pitboard.sources.archive import Archive
from pitboard.sources.keyed_table import KeyedTable
from pitboard.streaming.feeds import LiveTable, merged

STANDING_ORDER = ("year", "round", "driverStandingsId")
STANDING_SCHEMA = (
    "driverId bigint, driverStandingsId bigint, raceId bigint, year int, round int, "
    "points double, position int, wins int"
)


def latest_standings(
    raw_standings: DataFrame, archive: Archive, output_dir: str
) -> LiveTable:
    """Upsert the latest championship standing for each driver.

    A correction overwrites the standing for the same round, but a late-arriving row for an older
    round never overwrites a newer one.
    """
    archive.require("races")

    def compute_standing_updates(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
        enriched_df = in_listed_races(batch_df, archive.reopen())
        latest_df = table.with_stored(
            last_per_key(enriched_df, ["driverId"], STANDING_ORDER)
        )
        stored_sort_key = F.struct(*(f"stored.{column}" for column in STANDING_ORDER))
        return latest_df.filter(
            F.col("stored").isNull() | (F.struct(*STANDING_ORDER) > stored_sort_key)
        )

    standings_df = raw_standings.drop("positionText")
    return merged(
        standings_df,
        output_dir,
        STANDING_SCHEMA,
        ["driverId"],
        compute_standing_updates,
    )
