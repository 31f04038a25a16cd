"""Run-length encoded careers, from which driver form can be computed exactly.

A career is an array of *runs* of consecutive entries, each with an entry count and a form value.
Entries with the same year, round and finishing position collapse into one run, so the runs per
driver are bounded by the number of rounds times the number of finishing positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.features.momentum import FORM_DECAY

RUNS_TYPE = (
    "array<struct<year: int, round: int, form: int, entries: bigint, last_id: bigint>>"
)


def entries_to_runs(entries: DataFrame) -> DataFrame:
    """Convert each entry to a run of length one, keeping its ``driverId``."""
    runs = entries.withColumnsRenamed({"positionOrder": "form", "resultId": "last_id"})
    return runs.select(
        "driverId", "year", "round", "form", F.lit(1).alias("entries"), "last_id"
    )


def collect_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Collect a ``runs`` array of ``RUNS_TYPE`` per ``keys``, sorted oldest first.

    Runs with the same year, round and form are merged.
    """
    run_keys = ("year", "round", "form")
    return (
        runs.groupBy(*dict.fromkeys([*keys, *run_keys]))
        .agg(F.sum("entries").alias("entries"), F.max("last_id").alias("last_id"))
        .groupBy(*keys)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*run_keys, "entries", "last_id"))
            ).alias("runs")
        )
    )


def count_entries(runs_col: str) -> Column:
    """Count the entries in an array of runs."""
    return F.aggregate(
        f"{runs_col}.entries", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )


def compute_form_from_runs(runs_col: str) -> Column:
    """Compute the exponentially weighted mean finish from an array of runs sorted oldest first."""

    def add_run(acc: Column, run: Column) -> Column:
        weighted_form = run["form"] * FORM_DECAY.total_weight(run["entries"])
        return acc * FORM_DECAY.weight(run["entries"]) + weighted_form

    return F.aggregate(runs_col, F.lit(0.0), add_run) / FORM_DECAY.total_weight(
        count_entries(runs_col)
    )
