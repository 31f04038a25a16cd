"""End-to-end tests that run the CLI commands in the order a user would."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pitboard.cli import main
from pitboard.plans.incremental import CurrentResults, SeasonalForm
from tests.archives import write_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_forecast_pipeline_end_to_end(run, sample_dir, tmp_path):
    processed_dir, modeling_dir, models_dir = (
        tmp_path / name for name in ("processed", "modeling", "models")
    )
    assert "null_count" in run("clean", sample_dir, processed_dir)
    run(
        "features",
        processed_dir,
        modeling_dir,
        "--train",
        2010,
        2019,
        "--test",
        2020,
        2020,
    )
    forest_args = (
        "--trees",
        3,
        "--max-depth",
        2,
        "--max-bins",
        64,
        "--partition-rows",
        500,
    )
    assert "cv_mae" in run(
        "train", modeling_dir, models_dir, *forest_args, "--quick-search"
    )
    assert "hit_rate" in run("calibration", models_dir)
    run("score", models_dir, tmp_path, "--grid", 1, "--selected-track")
    run("score", models_dir, tmp_path, "--grid", 2, 9)

    assert set(pq.read_table(models_dir / "serving.parquet")["year"].to_pylist()) == {
        2020
    }
    forecasts = pq.read_table(tmp_path / "forecasts.parquet").to_pandas()
    assert set(forecasts.grid) == {2, 9}
    forecast = forecasts.iloc[0]
    output = run(
        "ask",
        models_dir,
        forecast.driverRef,
        forecast.race_name,
        "--grid",
        forecast.grid,
    )
    assert f"| P{forecast.expected_pos} " in output


def test_audit_export_and_incremental_commands(spark, run, sample_dir, tmp_path):
    assert "join_key_audit" in run("audit", sample_dir, tmp_path)
    assert "on_track_overtakes" in run("overtakes", sample_dir, tmp_path)
    run("export", sample_dir, tmp_path)
    assert pq.read_table(tmp_path / "chronological.parquet").num_rows > 0
    run("merge-results", sample_dir, tmp_path / "current")
    assert CurrentResults(spark, tmp_path / "current").read().count() > 0
    run("update-form", sample_dir, tmp_path / "form")
    assert SeasonalForm(spark, tmp_path / "form").last_season() == 2025


def test_out_of_range_grid_position_is_usage_error(run):
    with pytest.raises(SystemExit):
        run("score", "models", "output", "--grid", 21)
