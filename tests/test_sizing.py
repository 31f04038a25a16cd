"""Test that jobs keep task and file sizes bounded as the archive grows."""

from __future__ import annotations

import re

import pytest

from pitboard.definitions import load_sql_definition
from pitboard.features.entries import race_entries
from pitboard.features.modeling import FEATURES, build_model_inputs
from pitboard.seasons import DEFAULT_SEASONS, SPLITS
from pitboard.sources import sizing
from pitboard.sources.archive import Archive
from tests.comparison import assert_matches_sql


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``TASK_ROWS`` so that the skewed archive's 1,200 results require 12 tasks."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)


def shuffle_partition_counts(plans: list[str]) -> set[int]:
    return {
        int(n)
        for n in re.findall(r"hashpartitioning\([^()]*, (\d+)\)", "\n".join(plans))
    }


def test_entry_join_sizes_shuffle_partitions_by_row_count(
    spark, odd_dir, small_tasks, executed_plans
):
    assert_matches_sql(
        race_entries(spark, odd_dir), load_sql_definition("race_entries"), odd_dir
    )
    assert shuffle_partition_counts(executed_plans()) == {12}


def test_session_config_is_restored_after_job_failure(spark, odd_dir, small_tasks):
    original_conf = spark.conf.getAll
    with pytest.raises(OSError, match="power cut"), sizing.bounded_tasks(
        Archive(spark, odd_dir)
    ):
        assert spark.conf.getAll != original_conf
        raise OSError("power cut")
    assert spark.conf.getAll == original_conf


def test_large_model_inputs_are_materialized_to_avoid_repeated_joins(
    spark, odd_dir, small_tasks, executed_plans
):
    inputs_df = build_model_inputs(
        Archive(spark, odd_dir), DEFAULT_SEASONS, *SPLITS
    ).select(
        *(
            "split",
            "resultId",
            "year",
            "round",
            "race_name",
            "driverRef",
            "constructor_name",
        ),
        *("positionOrder", "top3", "top10", *FEATURES),
    )
    assert_matches_sql(inputs_df, load_sql_definition("history_features"), odd_dir)
    *build_plans, read_plan = executed_plans()
    assert shuffle_partition_counts(build_plans) == {12}
    assert "Join" not in read_plan
