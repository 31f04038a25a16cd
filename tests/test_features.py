"""Test pre-race features against hand-computed values for a small season."""

from __future__ import annotations

import pytest

from pitboard.features import history, momentum
from pitboard.features.modeling import FEATURES, build_leak_free_inputs
from pitboard.sources.archive import Archive
from tests.archives import records, write_archive
from tests.comparison import assert_rows

# Race IDs are not in chronological order, and the last race belongs to the test split.
RACES = records(
    "raceId year round name",
    (30, 2022, 1, "North"),
    (10, 2022, 2, "South"),
    (20, 2022, 3, "North"),
    (40, 2023, 1, "North"),
)
RESULTS = records(
    "raceId driverId constructorId positionOrder",
    *((30, 1, 10, 1), (30, 2, 10, 2), (30, 3, 20, 3)),
    *((10, 3, 20, 1), (10, 1, 10, 3), (10, 2, 10, 11)),
    *((20, 1, 10, 2), (20, 2, 10, 4), (20, 3, 20, 10)),
    *((40, 1, 10, 5), (40, 4, 30, 6)),
)
OTHER_TABLES = {
    "drivers": [{"driverRef": name} for name in "abcd"],
    "constructors": records(
        "constructorId name", (10, "Red"), (20, "Blue"), (30, "New")
    ),
    "driver_standings": records(
        "raceId driverId points position",
        (30, 1, 25.0, 1),
        (30, 1, 24.0, None),
        (10, 1, 40.0, 2),
    ),
    "constructor_standings": records(
        "raceId constructorId points",
        *(
            (30, 10, 43.0),
            (30, 20, 15.0),
            (10, 10, 58.0),
            (10, 20, 40.0),
            (20, 10, 88.0),
        ),
    ),
}


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("season")
    return write_archive(archive_dir, races=RACES, results=RESULTS, **OTHER_TABLES)


def collect_in_result_order(df, column):
    return [row[column] for row in df.orderBy("resultId").collect()]


def test_driver_form_weights_prior_finishes_across_seasons(spark, season):
    expected = [15, 15, 15, 3, 1, 2, 3.7 / 1.7, 12.4 / 1.7, 3.1 / 1.7, 4.59 / 2.19, 15]
    assert collect_in_result_order(
        momentum.driver_form(spark, season), "driver_form"
    ) == pytest.approx(expected)


def test_amended_standing_overrides_original_including_nulls(spark, season):
    standings_df = momentum.driver_pre_race_standings(spark, season).filter(
        "driverId = 1"
    )
    assert collect_in_result_order(standings_df, "driver_points_pre_race") == [
        0,
        24,
        40,
        0,
    ]
    assert collect_in_result_order(standings_df, "driver_pos_pre_race") == [
        20,
        20,
        2,
        20,
    ]


def test_second_car_uses_constructor_standing_from_same_race(spark, season):
    standings_df = momentum.constructor_pre_race_standings(spark, season)
    expected = [0, 43, 0, 15, 43, 58, 58, 88, 40, 88, 0]
    assert (
        collect_in_result_order(standings_df, "constructor_points_pre_race") == expected
    )


def test_team_form_orders_by_race_id_unless_leak_free(spark, season):
    red_team_filter = "constructorId = 10 and raceId < 40"
    by_race_id_df = (
        momentum.team_form(spark, season)
        .filter(red_team_filter)
        .select("raceId", "team_form")
    )
    assert_rows(by_race_id_df, [(10, 15.0), (20, 7.0), (30, 7.9 / 1.7)])
    chronological_df = momentum.leak_free_team_features(spark, season).filter(
        red_team_filter
    )
    assert_rows(
        chronological_df.select("raceId", "constructor_points_pre_race", "team_form"),
        [(30, 0.0, 15.0), (10, 43.0, 1.5), (20, 58.0, 8.05 / 1.7)],
    )


def test_leak_free_averages_exclude_current_round(spark, season):
    averages_df = history.leak_free_history_features(spark, season)
    assert collect_in_result_order(averages_df, "driver_track_history") == [12] * 6 + [
        1,
        2,
        3,
        1.5,
        12,
    ]


def test_leak_free_inputs_ignore_current_and_future_outcomes(spark, season, tmp_path):
    modified_results = [
        r | {"positionOrder": 19} if r["raceId"] in (20, 40) else r for r in RESULTS
    ]
    modified_dir = write_archive(
        tmp_path, races=RACES, results=modified_results, **OTHER_TABLES
    )
    original_df, modified_df = (
        build_leak_free_inputs(Archive(spark, archive_dir))
        .filter("year = 2022")
        .select("resultId", *FEATURES)
        for archive_dir in (season, modified_dir)
    )
    assert_rows(modified_df, original_df.collect())
