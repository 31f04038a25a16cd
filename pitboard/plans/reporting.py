"""Jobs that store a whole set of reports, one table per chart."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.features.entries import ENTRY_IDS, race_entries
from pitboard.functions.outcomes import did_not_finish, finish_labels
from pitboard.reports import diagnostics, leaderboards, overview, pace
from pitboard.session import map_concurrently
from pitboard.sources.archive import Archive, SharedArchive
from pitboard.sources.schemas import FEATURE_TABLES, REPORT_TABLES
from pitboard.sources.scratch import scratch_folder, scratch_scope
from pitboard.sources.tables import summary_table, write_parquet

EXPLORATORY_REPORTS = (
    overview.profile_columns,
    overview.dob_histogram,
    overview.position_text_values,
    overview.circuit_map,
    pace.fastest_lap_density,
    pace.fastest_lap_histogram,
    pace.fastest_lap_timeline,
    pace.max_speed_by_year,
    pace.mean_speed_by_year,
    leaderboards.top_driver_points_breakdown,
    leaderboards.points_by_position,
    leaderboards.top_drivers_by_points,
    leaderboards.top_drivers_by_wins,
    leaderboards.top_drivers_by_fastest_laps,
    leaderboards.top_drivers_by_poles,
    leaderboards.top_constructors_by_points,
    leaderboards.top_constructors_by_wins,
    leaderboards.drivers_by_nationality,
    leaderboards.drivers_by_status,
)

EXPLORED_COLUMNS = (
    *(*ENTRY_IDS, "statusId", "grid", "position", "positionText", "points", "rank"),
    *overview.MEASURES,
)

# These need every single speed with its season, and share the one join that provides it.
SPEED_REPORTS = {
    "speed_density_by_year": pace.speed_densities,
    "speed_mode_by_year": pace.speed_modes,
    "speeds_by_year": pace.speed_frequencies,
}

DASHBOARD_YEARS = (2017, 2024)
DASHBOARD_REPORTS = (
    diagnostics.driver_position_gains,
    diagnostics.regulation_impact,
    diagnostics.reliability_trend,
    diagnostics.grid_vs_result,
    diagnostics.grid_finish_correlation,
    diagnostics.track_type_grid_correlation,
    diagnostics.circuit_position_variance,
    diagnostics.track_type_position_variance,
)


def exploratory_report(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Store every table of the exploratory analysis, and return the row count of each.

    The raw results are read and typed once, and the reports share their aggregates.
    """
    report_dir = report_dir or scratch_folder(spark, "reports")
    with scratch_scope(spark):
        folder = Archive(spark, data_dir).columnar(*REPORT_TABLES).folder
        archive = SharedArchive(spark, folder, results=EXPLORED_COLUMNS)

        def speeds(shared: Archive) -> DataFrame:
            return pace.season_speeds(spark, shared)

        def from_speeds(report: Callable[[DataFrame], DataFrame]) -> DataFrame:
            return report(archive.derived(speeds))

        reports = {
            name: partial(from_speeds, report) for name, report in SPEED_REPORTS.items()
        }
        reports |= {r.__name__: partial(r, spark, archive) for r in EXPLORATORY_REPORTS}
        return write_reports(spark, reports, report_dir)


def diagnostic_dashboard_extracts(
    spark: SparkSession,
    data_dir: str,
    report_dir: str | None = None,
    years: tuple[int, int] = DASHBOARD_YEARS,
) -> DataFrame:
    """Store the dashboard tables for ``years``, and return the row count of each.

    They cover rule changes, reliability, grid advantage and overtaking. ``entry_detail`` holds
    the labelled entries behind them, for drilling down.
    """

    def entry_detail(folder: str) -> DataFrame:
        entries = race_entries(spark, folder).filter(F.col("year").between(*years))
        return entries.withColumns({**finish_labels(), "DNF": did_not_finish()})

    report_dir = report_dir or scratch_folder(spark, "dashboards")
    with scratch_scope(spark):
        folder = Archive(spark, data_dir).columnar(*FEATURE_TABLES).folder
        reports = {"entry_detail": partial(entry_detail, folder)}
        reports |= {
            r.__name__: partial(r, spark, folder, years) for r in DASHBOARD_REPORTS
        }
        return write_reports(spark, reports, report_dir)


def write_reports(
    spark: SparkSession, reports: Mapping[str, Callable[[], DataFrame]], report_dir: str
) -> DataFrame:
    """Build and store independent reports side by side; ``(report, row_count)`` as read back."""

    def store(name: str) -> tuple[str, int]:
        return name, write_parquet(reports[name](), report_dir, name).count()

    counts = map_concurrently(spark, store, reports)
    return summary_table(spark, counts, "report string, row_count bigint")
