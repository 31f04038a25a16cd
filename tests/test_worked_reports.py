"""Tests for reports, using archives small enough to verify by hand."""

from __future__ import annotations

import random

import pytest

from pitboard.definitions import load_sql_definition
from pitboard.reports import quality
from pitboard.reports.overtakes import on_track_overtakes
from pitboard.reports.standings import reconcile_driver_standings
from tests.archives import records, write_archive
from tests.comparison import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    """Write an archive of two drivers in two 2021 street races and one 2022 park circuit race."""
    return write_archive(
        tmp_path_factory.mktemp("season"),
        results=records(
            "raceId driverId constructorId grid positionOrder position points rank statusId "
            "fastestLapSpeed",
            (1, 1, 1, 1, 1, "1", 25.0, "1", 1, "200"),
            (1, 2, 2, 2, 2, "2", 18.0, "2", 1, "190"),
            (2, 1, 1, 1, 5, "\\N", 0.0, "2", 2, "inf"),
            (2, 2, 2, 2, 1, "1", 25.0, "1", 1, "210"),
            (3, 1, 1, 3, 1, "1", 25.0, "1", 1, "220"),
            (3, 2, 1, 1, 2, "2", 18.0, "2", 1, "230"),
        ),
        races=records("year circuitId", (2021, 1), (2021, 1), (2022, 2), (2023, 9)),
        circuits=records(
            "circuitRef name", ("town", "High Street"), ("park", "Green Park")
        ),
        drivers=records(
            "driverRef code nationality", ("ada", "ADA", "A"), ("bo", "BOO", "A")
        ),
        constructors=records("constructorRef name", ("red", "Red"), ("blue", "Blue")),
        statuses=records("status", ("Finished",), ("Engine",)),
    )


def test_join_key_audit_counts_unmatched_and_duplicate_keys(spark, tmp_path):
    results = records("raceId driverId", (1, 1), (1, 1), (1, 2), (2, 2))
    standings = records("raceId driverId", (1, 1), (1, 1), (1, 2), (3, 3), (3, 3))
    folder = write_archive(
        tmp_path, results=results, races=[{}], driver_standings=standings
    )
    audit_df = quality.join_key_audit(spark, folder).filter(
        "target IN ('races', 'driver_standings')"
    )
    assert_rows(audit_df, [("races", 4, 1, 0, 0), ("driver_standings", 4, 1, 2, 2)])


def test_standings_are_reconciled_with_latest_race_and_sprint_results(spark, tmp_path):
    folder = write_archive(
        tmp_path,
        races=records("year round", (2020, 2), (2020, 1), (2020, 3), (2021, 1)),
        results=records(
            "raceId points position",
            (2, 9.0, "2"),
            (2, 25.0, "1.0"),
            (1, 0.5, "9"),
            (7, 9.0, "1"),
        ),
        sprint_results=records("raceId points position", (1, 8.0, "1")),
        driver_standings=records(
            "raceId points wins", (1, 1.0, 1), (1, 33.5, 1), (3, 33.5, 2), (4, 0.0, 0)
        ),
    )
    assert_rows(
        reconcile_driver_standings(spark, folder).drop("driverId"),
        [
            (2, 25.0, 1, None, None, "missing"),
            (1, 33.5, 1, 33.5, 1, "agrees"),
            (3, 33.5, 1, 33.5, 2, "differs"),
            (4, 0.0, 0, 0.0, 0, "agrees"),
        ],
    )


def test_overtakes_distinguish_pit_stop_passes_from_on_track_passes(spark, tmp_path):
    running_order_by_lap = {
        1: (1, 2, 3),
        2: (2, 3, 1),
        3: (3, 1, 2),
        4: (1, 3, 2),
        6: (2, 3, 1),
    }
    laps = [
        {"raceId": 1, "lap": lap, "driverId": driver_id, "position": position}
        for lap, driver_ids in running_order_by_lap.items()
        for position, driver_id in enumerate(driver_ids, start=1)
    ]
    pit_stops = [{"raceId": 1, "driverId": 1, "lap": 2}] * 2
    laps = [*laps, *laps, {"raceId": 2}]
    folder = write_archive(
        tmp_path, races=[{}] * 3, lap_times=laps, pit_stops=pit_stops
    )
    overtakes_df = on_track_overtakes(spark, folder).drop("year", "circuitId")
    assert_rows(overtakes_df, [(1, 2, 3, True), (2, 0, 0, False)])


def test_overtakes_match_sql_with_tied_null_and_extreme_positions(spark, tmp_path):
    rng = random.Random(3)
    positions = [None, -(2**31), 2**31 - 1, *range(-2, 18)]

    def generate_lap_key() -> dict:
        return {
            "raceId": rng.randint(1, 3),
            "driverId": rng.randrange(60),
            "lap": rng.randrange(5),
        }

    laps = [
        generate_lap_key() | {"position": rng.choice(positions)} for _ in range(1500)
    ]
    pit_stops = [generate_lap_key() for _ in range(100)]
    folder = write_archive(
        tmp_path, races=[{}] * 2, lap_times=laps, pit_stops=pit_stops
    )
    assert_matches_sql(
        on_track_overtakes(spark, folder),
        load_sql_definition("on_track_overtakes"),
        folder,
    )
