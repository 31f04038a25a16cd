"""Schemas for the racing archive tables: columns, storage types and cleaning functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitboard.functions import cleaning


@dataclass(frozen=True)
class ColumnType:
    """A column's storage type and cleaning function."""

    stored: str
    clean: Callable[[Column], Column] = lambda value: value


ID = ColumnType("bigint")
INT = ColumnType("int")
DOUBLE = ColumnType("double")
TEXT = ColumnType("string", cleaning.clean_text)
INT_TEXT = ColumnType("string", cleaning.parse_int)
MILLIS_TEXT = ColumnType("string", cleaning.parse_millis)
NUMBER_TEXT = ColumnType("string", cleaning.parse_number)
LAP_TEXT = ColumnType("string", cleaning.parse_lap_time)
CLOCK_TEXT = ColumnType("string", cleaning.parse_clock_time)
DATE_TEXT = ColumnType("string", cleaning.parse_date)


@dataclass(frozen=True)
class TableSpec:
    """Schema and metadata for one archive table.

    ``row_id`` is the column that numbers rows in arrival order. ``unused`` lists columns that no
    analysis reads. ``aliases`` are alternative file names the table may be exported under.
    """

    columns: Mapping[str, ColumnType]
    row_id: str | None = None
    unused: tuple[str, ...] = ()
    aliases: tuple[str, ...] = ()

    def stored_schema(self, *columns: str) -> StructType:
        """Return the declared raw schema for the given columns (all by default)."""
        fields = (
            f"`{name}` {self.columns[name].stored}" for name in columns or self.columns
        )
        return StructType.fromDDL(", ".join(fields))

    def from_text(self, csv_df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Cast CSV fields to their storage types. Numeric columns may also contain null markers."""
        return csv_df.select(
            *(
                cleaning.parse_csv_field(F.col(c), self.columns[c].stored).alias(c)
                for c in columns
            )
        )

    def cleaned(self, raw_df: DataFrame, /, *columns: str, **renames: str) -> DataFrame:
        """Select and clean columns, renaming those passed as ``new_name="column"``."""
        column_mapping = {column: column for column in columns} | renames
        return raw_df.select(
            *(
                self.columns[c].clean(F.col(c)).alias(name)
                for name, c in column_mapping.items()
            )
        )


_RESULT_COLUMNS = {
    "resultId": ID,
    "raceId": ID,
    "driverId": ID,
    "constructorId": ID,
    "number": INT_TEXT,
    "grid": INT,
    "position": INT_TEXT,
    "positionText": TEXT,
    "positionOrder": INT,
    "points": DOUBLE,
    "laps": INT,
    "time": TEXT,
    "milliseconds": MILLIS_TEXT,
    "fastestLap": INT_TEXT,
    "rank": INT_TEXT,
    "fastestLapTime": LAP_TEXT,
    "fastestLapSpeed": NUMBER_TEXT,
    "statusId": ID,
}
_SESSION_COLUMNS = {
    f"{session}_{suffix}": dtype
    for session in ("fp1", "fp2", "fp3", "quali", "sprint")
    for suffix, dtype in (("date", DATE_TEXT), ("time", CLOCK_TEXT))
}
_STANDING_COLUMNS = {
    "points": DOUBLE,
    "position": INT,
    "positionText": TEXT,
    "wins": INT,
}

TABLES = {
    "results": TableSpec(_RESULT_COLUMNS, row_id="resultId", unused=("number", "time")),
    "sprint_results": TableSpec(
        {
            c: dtype
            for c, dtype in _RESULT_COLUMNS.items()
            if c not in ("rank", "fastestLapSpeed")
        },
        row_id="resultId",
        unused=("number", "time"),
    ),
    "races": TableSpec(
        {
            "raceId": ID,
            "year": INT,
            "round": INT,
            "circuitId": ID,
            "name": TEXT,
            "date": DATE_TEXT,
            "time": CLOCK_TEXT,
            "url": TEXT,
            **_SESSION_COLUMNS,
        },
        unused=("url", *_SESSION_COLUMNS),
    ),
    "circuits": TableSpec(
        {
            "circuitId": ID,
            "circuitRef": TEXT,
            "name": TEXT,
            "location": TEXT,
            "country": TEXT,
            "lat": DOUBLE,
            "lng": DOUBLE,
            "alt": NUMBER_TEXT,
            "url": TEXT,
        },
        unused=("url",),
    ),
    "drivers": TableSpec(
        {
            "driverId": ID,
            "driverRef": TEXT,
            "number": INT_TEXT,
            "code": TEXT,
            "forename": TEXT,
            "surname": TEXT,
            "dob": DATE_TEXT,
            "nationality": TEXT,
            "url": TEXT,
        },
        unused=("url",),
    ),
    "constructors": TableSpec(
        {
            "constructorId": ID,
            "constructorRef": TEXT,
            "name": TEXT,
            "nationality": TEXT,
            "url": TEXT,
        },
        unused=("url",),
    ),
    "statuses": TableSpec({"statusId": ID, "status": TEXT}, aliases=("status",)),
    "qualifying": TableSpec(
        {
            "qualifyId": ID,
            "raceId": ID,
            "driverId": ID,
            "constructorId": ID,
            "number": INT,
            "position": INT,
            "q1": LAP_TEXT,
            "q2": LAP_TEXT,
            "q3": LAP_TEXT,
        },
        row_id="qualifyId",
        unused=("number",),
    ),
    "driver_standings": TableSpec(
        {"driverStandingsId": ID, "raceId": ID, "driverId": ID, **_STANDING_COLUMNS},
        row_id="driverStandingsId",
        unused=("positionText",),
    ),
    "constructor_standings": TableSpec(
        {
            "constructorStandingsId": ID,
            "raceId": ID,
            "constructorId": ID,
            **_STANDING_COLUMNS,
        },
        row_id="constructorStandingsId",
        unused=("positionText",),
    ),
    "lap_times": TableSpec(
        {
            "raceId": ID,
            "driverId": ID,
            "lap": INT,
            "position": INT,
            "time": LAP_TEXT,
            "milliseconds": MILLIS_TEXT,
        }
    ),
    "pit_stops": TableSpec(
        {
            "raceId": ID,
            "driverId": ID,
            "stop": INT,
            "lap": INT,
            "time": CLOCK_TEXT,
            "duration": TEXT,
            "milliseconds": MILLIS_TEXT,
        },
        unused=("time", "duration"),
    ),
    "constructor_results": TableSpec(
        {
            "constructorResultsId": ID,
            "raceId": ID,
            "constructorId": ID,
            "points": DOUBLE,
            "status": TEXT,
        },
        row_id="constructorResultsId",
    ),
}

# Not every export has these, and no analysis reads them.
OPTIONAL_TABLES = ("constructor_results",)
CORE_TABLES = tuple(name for name in TABLES if name not in OPTIONAL_TABLES)
REPORT_TABLES = ("results", "races", "circuits", "drivers", "constructors", "statuses")
FEATURE_TABLES = (
    *REPORT_TABLES,
    "qualifying",
    "driver_standings",
    "constructor_standings",
)
