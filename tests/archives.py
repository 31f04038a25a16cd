"""Build small test archives. All names and malformed values here are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pitboard.functions.cleaning import MISSING_MARKERS
from pitboard.sources.schemas import CORE_TABLES, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}

# Defaults for non-nullable columns that a test does not set.
COLUMN_DEFAULTS = {
    **dict.fromkeys(
        ("raceId", "driverId", "constructorId", "circuitId", "statusId"), 1
    ),
    **dict.fromkeys(("grid", "positionOrder", "laps", "lap", "stop", "round"), 1),
    **dict.fromkeys(("name", "status", "forename", "surname", "positionText"), "x"),
    **dict.fromkeys(("circuitRef", "driverRef", "constructorRef"), "x"),
    "points": 0.0,
    "wins": 0,
    "year": 2020,
    "date": "2020-01-01",
}

EDGE_CASE_STRINGS = (
    "plain",
    "Plain",
    "plain ",
    " padded\t",
    " ",
    "comma, inside",
    'say "when"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nends",
    "\n",
    "#hash",
    "café",
    "café",
    "Ａ fullwidth",
    "\U0001f3c1 flag",
    "Жуков",
    "na",
    "NA ",
)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the table's schema. The first column defaults to the row number."""
    columns = TABLES[table_name].columns
    schema = pa.schema(
        [
            (column, ARROW_TYPES[column_type.stored])
            for column, column_type in columns.items()
        ]
    )
    filled_rows = [
        COLUMN_DEFAULTS | {schema.names[0]: row_number} | row
        for row_number, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(filled_rows, schema), path)


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write all core tables, empty unless rows are given, and return the archive directory."""
    for name in CORE_TABLES:
        write_table(archive_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(archive_dir)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_skewed_tables() -> dict[str, list[dict]]:
    """Generate random tables where one driver, constructor and race each have a third of the rows."""
    rng = random.Random(7)

    def random_text(*choices: str) -> str:
        return rng.choice(
            MISSING_MARKERS if rng.random() < 0.1 else choices or EDGE_CASE_STRINGS
        )

    def maybe_corrupt(valid: str, *malformed: str) -> str | None:
        dirty_values = (
            None,
            random_text("?"),
            f" {valid}",
            f"{valid}\n",
            rng.choice(MISSING_MARKERS),
            *malformed,
        )
        return valid if rng.random() < 0.8 else rng.choice(dirty_values)

    def random_int_string(max_value: int) -> str | None:
        valid = f"{rng.randint(0, max_value)}{rng.choice(['', '.0'])}"
        return maybe_corrupt(valid, "1.5", "+1", "1e1", "1234567890", "٣")

    def random_date_string(year: int) -> str | None:
        valid = f"{year}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        return maybe_corrupt(valid, f"{year}-02-30", f"{year}-1-5", f"{year}")

    def skewed_key(dimension_size: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(2, dimension_size + 2)

    def make_entry_ids() -> dict:
        return {
            "raceId": skewed_key(60),
            "driverId": skewed_key(40),
            "constructorId": skewed_key(14),
        }

    def random_position() -> int | None:
        return rng.choice([None, *range(1, 23)])

    def make_standing() -> dict:
        return make_entry_ids() | {
            "points": rng.randint(0, 99) / 2,
            "position": random_position(),
            "wins": skewed_key(3),
        }

    def make_result() -> dict:
        lap_time = f"1:{rng.randint(0, 59):02}.{rng.randint(0, 999):03}"
        return make_entry_ids() | {
            "grid": rng.randint(0, 22),
            "position": random_int_string(6),
            "positionText": random_text("1", "1.0", "R", "r"),
            "positionOrder": rng.randint(1, 14),
            "points": rng.choice([0.0, 0.0, 0.5, 9.0]),
            "laps": rng.randint(0, 70),
            "milliseconds": random_int_string(9_000_000),
            "fastestLap": random_int_string(60),
            "rank": random_int_string(3),
            "fastestLapTime": maybe_corrupt(
                lap_time, "1:60.000", "100:00.000", "1:27.45"
            ),
            "fastestLapSpeed": maybe_corrupt(
                f"{rng.gauss(210, 15):.1f}", "inf", "-inf", "201,774", ".5"
            ),
            "statusId": skewed_key(8),
        }

    def make_race(race_id: int) -> dict:
        year = (
            2021
            if race_id == 1
            else rng.choice([2013, 2014, 2016, 2017, 2022, 2023, 2024, 2025])
        )
        return {
            "year": year,
            "round": rng.randint(1, 4),
            "circuitId": skewed_key(8),
            "name": random_text(*EDGE_CASE_STRINGS[::3]),
            "date": random_date_string(year) or "tbc",
            "time": maybe_corrupt("14:10:00", "24:00:00", "4:10:00"),
        }

    def make_driver() -> dict:
        text_fields = {
            column: random_text()
            for column in ("driverRef", "forename", "surname", "nationality")
        }
        birth_date = random_date_string(rng.randint(1950, 2005))
        return text_fields | {
            "code": random_text("ABC", "abc", "XYZ"),
            "number": random_int_string(99),
            "dob": birth_date,
        }

    def make_circuit() -> dict:
        text_fields = {
            "circuitRef": random_text(),
            "name": random_text("Old Street", "street park"),
            "country": random_text(),
        }
        return text_fields | {
            "lat": rng.choice([None, -1.5]),
            "alt": maybe_corrupt("-7", "12 m"),
        }

    statuses = (
        "Finished",
        "finished",
        "+1 Lap",
        "a=b",
        "Engine",
        "Engine",
        "\\N",
        "x\nFinished",
    )
    return {
        "results": [make_result() for _ in range(1200)],
        "sprint_results": [make_result() for _ in range(20)],
        "races": [make_race(race_id) for race_id in range(1, 61)],
        "circuits": [make_circuit() for _ in range(8)],
        "drivers": [make_driver() for _ in range(40)],
        "constructors": [
            {"constructorRef": random_text(), "name": random_text()} for _ in range(14)
        ],
        "statuses": [{"status": status} for status in statuses],
        "qualifying": [
            make_entry_ids() | {"position": random_position()} for _ in range(900)
        ],
        "driver_standings": [make_standing() for _ in range(900)],
        "constructor_standings": [make_standing() for _ in range(600)],
        "lap_times": [
            make_entry_ids() | {"time": maybe_corrupt("1:30.000")} for _ in range(20)
        ]
        * 2,
        "pit_stops": [
            make_entry_ids() | {"milliseconds": random_int_string(30_000)}
            for _ in range(20)
        ]
        * 2,
    }
