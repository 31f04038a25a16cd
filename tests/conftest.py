"""Shared fixtures for the Spark session and test archives."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pitboard.session import build_session
from tests.archives import make_skewed_tables, write_archive

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def executed_plans(spark: SparkSession, configure: Callable) -> Callable[[], list[str]]:
    """Return a function that lists the physical plans executed since the test started."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "999",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    status_store = spark._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    return lambda: [
        execution.physicalPlanDescription().split("== Initial Plan ==")[0]
        for execution in list_executions()
        if execution.executionId() > baseline_id
    ]


@pytest.fixture
def scans(executed_plans: Callable[[], list[str]]) -> Callable[[object, str], int]:
    """Return a function that counts scans of a given type on a path since the test started."""

    def count_scans(path: object, scan_type: str) -> int:
        plan_lines = "\n".join(executed_plans()).splitlines()
        return sum(scan_type in line and str(path) in line for line in plan_lines)

    return count_scans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample archive."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small archive with skewed keys, duplicates, orphaned IDs and edge-case strings."""
    return write_archive(tmp_path_factory.mktemp("odd"), **make_skewed_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an archive of empty tables."""
    return write_archive(tmp_path_factory.mktemp("empty"))
