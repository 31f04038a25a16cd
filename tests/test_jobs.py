"""Test the batch jobs (raw CSV to forecasts) and incremental table updates."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitboard.definitions import load_sql_definition
from pitboard.features.entries import read_entries
from pitboard.functions.cleaning import MISSING_MARKERS
from pitboard.models.forest import ForestSettings
from pitboard.plans.incremental import (
    CurrentResults,
    IncompleteSeasonError,
    SeasonalForm,
    incremental_driver_form,
)
from pitboard.sources.archive import Archive
from pitboard.sources.schemas import CORE_TABLES
from pitboard.sources.tables import write_csv
from tests.archives import make_skewed_tables, records, write_archive
from tests.comparison import assert_matches_sql, assert_rows

TINY_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=2)


@pytest.fixture
def raw_dir(odd_dir, tmp_path) -> Path:
    """Write each core table of the skewed archive to one CSV file using Python's csv module."""
    csv_dir = tmp_path / "raw"
    csv_dir.mkdir()
    for name in CORE_TABLES:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        with (csv_dir / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, table.column_names, lineterminator="\n")
            writer.writeheader()
            writer.writerows(table.to_pylist())
    return csv_dir


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 2, 1, 0)])
def test_current_results_merge_is_independent_of_batch_order(spark, tmp_path, order):
    columns = "resultId driverId constructorId position"
    batches = [
        records(columns, (1, 7, 1, "3"), (2, 8, 1, "4"), (3, 8, 1, "5.0")),
        records(columns, (4, 7, 1, "2"), (5, 7, 2, "9")),
        records(columns, (6, 7, 1, "\\N")),
    ]
    for batch_index in order:
        batch_dir = write_archive(
            tmp_path / f"delivery-{batch_index}", results=batches[batch_index]
        )
        CurrentResults(spark, tmp_path / "current").merge(
            Archive(spark, batch_dir).raw("results")
        )
    current_df = (
        CurrentResults(spark, tmp_path / "current").read().select(*columns.split())
    )
    assert_rows(current_df, [(6, 7, 1, None), (3, 8, 1, 5), (5, 7, 2, 9)])


def write_filtered_skewed_archive(output_dir: Path, predicate) -> str:
    """Write the skewed archive, keeping only results that satisfy ``predicate(year, resultId)``."""
    tables = make_skewed_tables()
    year_by_race_id = {
        race_id: race["year"] for race_id, race in enumerate(tables["races"], start=1)
    }
    tables["results"] = [
        result | {"resultId": result_id}
        for result_id, result in enumerate(tables["results"], start=1)
        if predicate(year_by_race_id.get(result["raceId"], 0), result_id)
    ]
    return write_archive(output_dir, **tables)


def test_incremental_form_is_idempotent_and_resumes_without_old_results(
    spark, odd_dir, tmp_path
):
    form = SeasonalForm(spark, tmp_path / "state")
    entries_df = read_entries(Archive(spark, odd_dir))
    for season in (2022, 2023, 2023, 2022):
        form.update(entries_df.filter(entries_df.year <= season), together_through=2022)
    assert (form.last_season(), form.table.version()) == (2023, 1)

    new_seasons_dir = write_filtered_skewed_archive(
        tmp_path / "new", lambda year, _: year > 2023
    )
    resumed_df = incremental_driver_form(spark, new_seasons_dir, tmp_path / "state")
    assert_matches_sql(resumed_df, load_sql_definition("career_form"), odd_dir)
    assert form.last_season() == 2025


@pytest.mark.parametrize(
    "came_first",
    [
        pytest.param(lambda year, _: year <= 2020, id="an-early-first-load"),
        pytest.param(
            lambda year, result_id: year < 2023 or (year == 2023 and result_id < 600),
            id="half",
        ),
        pytest.param(
            lambda _, result_id: result_id < 1100, id="late-results-of-old-seasons"
        ),
    ],
)
def test_incremental_form_handles_new_and_late_arriving_results(
    spark, odd_dir, tmp_path, came_first
):
    incremental_driver_form(
        spark, write_filtered_skewed_archive(tmp_path, came_first), tmp_path / "state"
    )
    resumed_df = incremental_driver_form(spark, odd_dir, tmp_path / "state")
    assert_matches_sql(resumed_df, load_sql_definition("career_form"), odd_dir)


def test_incremental_form_rejects_season_missing_earlier_results(spark, tmp_path):
    initial_dir = write_filtered_skewed_archive(
        tmp_path / "first", lambda year, result_id: year == 2023 and result_id < 600
    )
    remaining_dir = write_filtered_skewed_archive(
        tmp_path / "rest", lambda year, result_id: year == 2023 and result_id >= 600
    )
    incremental_driver_form(spark, initial_dir, tmp_path / "state")
    with pytest.raises(IncompleteSeasonError, match="2023"):
        incremental_driver_form(spark, remaining_dir, tmp_path / "state")


def test_stored_table_is_read_in_parallel_without_shuffle(
    spark, tmp_path, configure, executed_plans
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    statuses_df = spark.range(0, 5_000, 1, 1).selectExpr(
        "id AS statusId", "'reason ' || id AS status"
    )
    write_csv(statuses_df, tmp_path, "statuses")
    stored_df = Archive(spark, tmp_path).stored("statuses")
    assert_rows(
        stored_df,
        [(str(status_id), f"reason {status_id}") for status_id in range(5_000)],
    )
    assert not any("Exchange" in plan for plan in executed_plans())
    assert stored_df.rdd.getNumPartitions() >= 10
