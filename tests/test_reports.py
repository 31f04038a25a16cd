"""Test reports with no exact SQL equivalent and the jobs that write sets of reports."""

from __future__ import annotations

import numpy as np
import pytest

from pitboard.definitions import load_sql_definition
from pitboard.operators.distributions import estimate_quartiles
from pitboard.plans.reporting import diagnostic_dashboard_extracts, exploratory_report
from pitboard.reports import leaderboards, overview, pace, quality
from tests.archives import make_skewed_tables, records, write_archive
from tests.comparison import assert_matches_sql, assert_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error(spark, folder):
    _, profiled_values = run_sql(load_sql_definition("profiled_values"), folder)
    estimates = overview.approx_profile_quartiles(spark, folder).collect()
    assert sorted(row[0] for row in estimates) == sorted(
        [*overview.MEASURES, *overview.DATE_SOURCES]
    )
    for name, n, *quartiles in estimates:
        values = np.array(
            [value for column, value in profiled_values if column == name]
        )
        assert n == len(values)
        if not n:
            assert quartiles == [None] * 3
            continue
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).sum() <= (q + 0.0002) * n + 1
            assert (values <= estimate).sum() >= (q - 0.0002) * n - 1


def test_approx_distinct_driver_counts_are_within_tolerance(spark, folder):
    _, exact_rows = run_sql(load_sql_definition("drivers_per_group"), folder)
    approx_rows = leaderboards.approx_distinct_drivers(spark, folder).collect()
    estimates = {row[:3]: row[3] for row in approx_rows}
    assert estimates == pytest.approx({row[:3]: row[3] for row in exact_rows}, rel=0.03)


def test_approx_densities_are_within_tolerance(spark, sample_dir):
    exact = (
        pace.speed_density_by_year(spark, sample_dir)
        .toPandas()
        .set_index(["year", "i"])
    )
    approx = (
        pace.approx_speed_density_by_year(spark, sample_dir)
        .toPandas()
        .set_index(["year", "i"])
    )
    assert sorted(approx.index) == sorted(exact.index)
    max_error = (approx.density - exact.density).abs().groupby("year").max()
    assert (max_error <= 0.002 * exact.density.groupby("year").max()).all()


def test_bin_width_adapts_to_low_variance_speeds(spark, tmp_path):
    results = [{"fastestLapSpeed": f"200.{n * n % 41:03}"} for n in range(300)]
    archive_dir = write_archive(tmp_path, results=results, races=[{}])
    exact, approx = (
        np.array(
            [row.density for row in report(spark, archive_dir).orderBy("i").collect()]
        )
        for report in (pace.speed_density_by_year, pace.approx_speed_density_by_year)
    )
    assert np.abs(approx - exact).max() <= 0.002 * exact.max()


def test_approx_quartiles_on_large_dataset(spark):
    [(_, n, *quartiles)] = estimate_quartiles(
        spark.range(0, 2_000_000, 1, 20)
    ).collect()
    assert quartiles == pytest.approx([n / 4, n / 2, 3 * n / 4], abs=0.0002 * n)


def test_top_drivers_excludes_null_codes_and_breaks_ties_by_lower_id(spark, tmp_path):
    results = records(
        "driverId points", (1, 99.0), (3, 5.0), (2, 2.5), (2, 2.5), (4, 5.0)
    )
    drivers = [{"code": code} for code in ("\\N", "BBB", "AAA", "CCC")]
    archive_dir = write_archive(tmp_path, results=results, drivers=drivers)
    leaders_df = leaderboards.top_drivers_by_points(spark, archive_dir, k=2)
    assert_rows(leaders_df.select("place", "driverId"), [(1, 2), (2, 3)])
    with_null_codes_df = leaderboards.top_drivers_by_points(
        spark, archive_dir, k=2, keep_unnamed=True
    )
    assert_rows(with_null_codes_df.select("place", "code"), [(1, None), (2, "BBB")])


def test_catalog_skips_missing_table_and_registers_others(spark, tmp_path, caplog):
    archive_dir = write_archive(tmp_path, statuses=[{}, {}])
    catalog_df = quality.load_catalog(
        spark, archive_dir, ["statuses", "constructor_results", "drivers"]
    )
    expected = [("statuses", True, 2, 2), ("constructor_results", False, None, None)]
    assert_rows(catalog_df, [*expected, ("drivers", True, 0, 9)])
    assert "constructor_results is missing" in caplog.text
    assert spark.table("statuses").count() == 2


def test_dashboard_extracts_cover_exact_year_range(spark, odd_dir, tmp_path):
    tables = make_skewed_tables()
    race_ids = {
        i
        for i, race in enumerate(tables["races"], start=1)
        if 2017 <= race["year"] <= 2024
    }
    tables["results"] = [
        result for result in tables["results"] if result["raceId"] in race_ids
    ]
    filtered_dir = write_archive(tmp_path / "archive", **tables)

    row_counts = dict(diagnostic_dashboard_extracts(spark, odd_dir, tmp_path).collect())
    assert row_counts.pop("entry_detail") == len(tables["results"])
    for name in row_counts:
        extract_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert_matches_sql(extract_df, load_sql_definition(name), filtered_dir)
