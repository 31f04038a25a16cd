"""Clean racing exports, build features and reports, train models and forecast races."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitboard.functions.outcomes import GRID_SLOTS
from pitboard.models.forest import FULL_FOREST, ForestSettings
from pitboard.models.workload import DEFAULT_LAYOUT, Layout
from pitboard.plans import (
    cleaning,
    incremental,
    modeling,
    refresh,
    reporting,
    scoring,
    training,
)
from pitboard.reports import quality
from pitboard.reports.overtakes import on_track_overtakes
from pitboard.reports.standings import reconcile_driver_standings
from pitboard.scenarios.forecasts import Forecaster
from pitboard.seasons import DEFAULT_SEASONS, Seasons
from pitboard.session import build_session
from pitboard.sources.archive import SINGLE_LINE_CSV, Archive
from pitboard.streaming import qualifying, results, standings
from pitboard.streaming.feeds import read_feed

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Maps each streaming job name to its source table and job function.
STREAMS = {
    "clean-results": ("results", results.clean_results),
    "driver-totals": ("results", results.driver_totals),
    "driver-form": ("results", results.next_race_form),
    "passability": ("results", results.season_passability),
    "standings": ("driver_standings", standings.latest_standings),
    "forecasts": ("qualifying", qualifying.qualifying_forecasts),
}

AUDITS = (
    quality.load_catalog,
    quality.join_key_audit,
    quality.malformed_cells,
    reconcile_driver_standings,
)

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the summary it returns."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitboard").setLevel(logging.INFO)
    spark_conf = {SINGLE_LINE_CSV: "true"} if options.single_line_csv else {}
    summary = options.command(build_session(options.master, spark_conf), options)
    if summary is not None:
        summary.show(MAX_DISPLAY_ROWS, truncate=False, vertical=options.command is _ask)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(prog="pitboard", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--single-line-csv",
        action="store_true",
        help="no CSV value holds a line break, so a large file can be read by many tasks",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *path_args: str) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("clean", _clean, "raw_dir", "processed_dir").add_argument(
        "--drop-row-ids",
        action="store_true",
        help="only if no other command reads the output",
    )
    add_command("audit", _audit, "data_dir", "report_dir")
    add_command("explore", _explore, "data_dir", "report_dir")
    dashboards_parser = add_command("dashboards", _dashboards, "data_dir", "report_dir")
    _add_year_range_argument(dashboards_parser, "--years", reporting.DASHBOARD_YEARS)
    add_command("overtakes", _overtakes, "data_dir", "report_dir")
    add_command("export", _export, "data_dir", "output_dir")
    _add_season_arguments(
        add_command("features", _features, "data_dir", "modeling_dir")
    )
    _add_forest_arguments(add_command("train", _train, "modeling_dir", "model_dir"))
    add_command("calibration", _calibration, "model_dir")

    grid_kwargs = {"type": int, "choices": GRID_SLOTS, "metavar": "SLOT"}
    score_parser = add_command("score", _score, "model_dir", "output_dir")
    score_parser.add_argument("--grid", nargs="+", default=GRID_SLOTS, **grid_kwargs)
    score_parser.add_argument(
        "--selected-track",
        action="store_true",
        help="use drivers' records at the race in question",
    )
    add_command("ask", _ask, "model_dir", "driver", "race").add_argument(
        "--grid", default=1, **grid_kwargs
    )

    refresh_parser = add_command("refresh", _refresh, "raw_dir", "work_dir")
    refresh_parser.add_argument(
        "--stop-after", choices=refresh.STAGES, default=refresh.STAGES[-1]
    )
    _add_season_arguments(refresh_parser)
    _add_forest_arguments(refresh_parser)

    add_command("merge-results", _merge_results, "delivery_dir", "table_dir")
    add_command("update-form", _update_form, "data_dir", "state_dir")

    stream_commands = add_command("stream", _stream).add_subparsers(
        required=True, dest="job"
    )
    for name, (_, job) in STREAMS.items():
        job_parser = stream_commands.add_parser(name, help=job.__doc__.splitlines()[0])
        job_parser.add_argument("landing_dir")
        job_parser.add_argument("output_dir")
        if job is not results.driver_totals:
            job_parser.add_argument("data_dir")
        if job is qualifying.qualifying_forecasts:
            job_parser.add_argument("model_dir")
        job_parser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        job_parser.add_argument(
            "--follow", metavar="INTERVAL", help='keep running, like "30 seconds"'
        )
    return parser


def _add_year_range_argument(
    parser: ArgumentParser, flag: str, default: tuple[int, int]
) -> None:
    parser.add_argument(
        flag, type=int, nargs=2, default=default, metavar=("FIRST", "LAST")
    )


def _add_season_arguments(parser: ArgumentParser) -> None:
    _add_year_range_argument(parser, "--train", DEFAULT_SEASONS.train)
    _add_year_range_argument(parser, "--test", DEFAULT_SEASONS.test)


def _add_forest_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--trees", type=int, default=FULL_FOREST.trees)
    parser.add_argument("--max-depth", type=int, default=FULL_FOREST.max_depth)
    parser.add_argument("--max-bins", type=int, default=FULL_FOREST.max_bins)
    parser.add_argument(
        "--partition-rows", type=int, default=DEFAULT_LAYOUT.partition_rows
    )
    parser.add_argument(
        "--quick-search",
        action="store_true",
        help="tune over two depths, not the whole grid",
    )


def _parse_seasons(options: Namespace) -> Seasons:
    return Seasons(tuple(options.train), tuple(options.test))


def _parse_training_config(options: Namespace) -> tuple[ForestSettings, bool, Layout]:
    settings = ForestSettings(
        options.trees, options.max_depth, max_bins=options.max_bins
    )
    return settings, not options.quick_search, Layout(options.partition_rows)


def _clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Turn raw CSV exports into processed tables."""
    tables = cleaning.clean_exports(
        spark,
        options.raw_dir,
        options.processed_dir,
        keep_row_ids=not options.drop_row_ids,
    )
    return cleaning.null_counts(spark, tables)


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write reports on table sizes, broken join keys, malformed values and standings mismatches."""
    reports = {
        check.__name__: partial(check, spark, options.data_dir) for check in AUDITS
    }
    return reporting.write_reports(spark, reports, options.report_dir)


def _explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the exploratory analysis tables."""
    return reporting.exploratory_report(spark, options.data_dir, options.report_dir)


def _dashboards(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the extracts for the diagnostic dashboards."""
    return reporting.diagnostic_dashboard_extracts(
        spark, options.data_dir, options.report_dir, tuple(options.years)
    )


def _overtakes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a report of on-track and pit-stop overtakes per race."""
    reports = {
        on_track_overtakes.__name__: partial(
            on_track_overtakes, spark, options.data_dir
        )
    }
    return reporting.write_reports(spark, reports, options.report_dir)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export all entries in chronological order with a sequence number."""
    modeling.chronological_export(spark, options.data_dir, options.output_dir)


def _features(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the training and test tables."""
    modeling_df = modeling.build_modeling_tables(
        spark, options.data_dir, options.modeling_dir, _parse_seasons(options)
    )
    return modeling_df.groupBy("split").count()


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train the three models and export them with the serving table."""
    return training.train_stored(
        spark, options.modeling_dir, options.model_dir, *_parse_training_config(options)
    )


def _calibration(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print the exported models' probability calibration on the test seasons."""
    return scoring.saved_model_calibration(spark, options.model_dir).orderBy(
        "model", "band"
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Write forecasts for every driver, race name and grid slot."""
    scoring.write_forecasts(
        spark,
        options.model_dir,
        options.output_dir,
        options.grid,
        options.selected_track,
    )


def _ask(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print the forecast for one driver, race name and grid slot."""
    return Forecaster.load(spark, options.model_dir).ask(
        options.driver, options.race, options.grid
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run all stages from raw exports to forecasts, skipping those that are up to date."""
    settings = (
        _parse_seasons(options),
        *_parse_training_config(options),
        options.stop_after,
    )
    datasets = refresh.refresh(spark, options.raw_dir, options.work_dir, *settings)
    return refresh.stored_row_counts(spark, options.work_dir, datasets)


def _merge_results(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of results into the current results table."""
    batch_df = Archive(spark, options.delivery_dir).raw("results")
    incremental.CurrentResults(spark, options.table_dir).merge(batch_df)


def _update_form(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the stored driver form from seasons with new results."""
    incremental.incremental_driver_form(spark, options.data_dir, options.state_dir)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    table, job = STREAMS[options.job]
    inputs: list[object] = [
        read_feed(spark, table, options.landing_dir, options.format)
    ]
    if "data_dir" in options:
        inputs.append(Archive(spark, options.data_dir))
    if "model_dir" in options:
        inputs.append(Forecaster.load(spark, options.model_dir))
    stream = job(*inputs, options.output_dir)
    if options.follow:
        stream.follow(options.follow).awaitTermination()
    else:
        stream.catch_up()
