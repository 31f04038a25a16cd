"""Denormalised results table for ad-hoc analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitboard.features.entries import ENTRY_IDS
from pitboard.sources.archive import Archive
from pitboard.sources.schemas import REPORT_TABLES

RESULT_COLUMNS = (
    *(
        *ENTRY_IDS,
        "statusId",
        "grid",
        "position",
        "positionText",
        "positionOrder",
        "points",
    ),
    *(
        "laps",
        "milliseconds",
        "fastestLap",
        "rank",
        "fastestLapTime",
        "fastestLapSpeed",
    ),
)

# Columns selected from each dimension table. The first is the join key.
JOINED_COLUMNS = {
    "drivers": (
        *("driverId", "driverRef", "number", "code"),
        *("forename", "surname", "dob", "nationality"),
    ),
    "constructors": ("constructorId", "constructorRef", "name", "nationality"),
    "races": ("raceId", "year", "round", "circuitId", "name", "date", "time"),
    "statuses": ("statusId", "status"),
    "circuits": (
        "circuitId",
        "circuitRef",
        "name",
        "location",
        "country",
        "lat",
        "lng",
        "alt",
    ),
}

# Renames for columns that would collide in the join or whose unit changes during cleaning.
COLUMN_RENAMES = {
    "results": {"fastestLapTime": "fastest_lap_ms"},
    "drivers": {"number": "driver_number", "nationality": "driver_nationality"},
    "constructors": {
        "name": "constructor_name",
        "nationality": "constructor_nationality",
    },
    "races": {"name": "race_name", "date": "race_date", "time": "start_ms"},
    "circuits": {"name": "circuit_name"},
}


def results_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed results joined to their driver, constructor, race, status and circuit.

    Uses left joins, so rows with an unmatched key are kept with null dimension columns.
    """
    archive = Archive(spark, data_dir).require(*REPORT_TABLES)

    def read_table(name: str, columns: tuple[str, ...]) -> DataFrame:
        return archive.table(name, *columns).withColumnsRenamed(
            COLUMN_RENAMES.get(name, {})
        )

    wide_df = read_table("results", RESULT_COLUMNS)
    for name, columns in JOINED_COLUMNS.items():
        dim_df = read_table(name, columns)
        join_key, *dim_columns = dim_df.columns
        wide_df = wide_df.join(dim_df, join_key, "left").select(
            *wide_df.columns, *dim_columns
        )
    return wide_df
