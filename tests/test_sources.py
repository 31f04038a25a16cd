"""Tests for reading and writing archives, scratch tables and keyed tables."""

from __future__ import annotations

import csv
import gzip
import os
from pathlib import Path
from unittest.mock import Mock

import pytest

from pitboard.session import map_concurrently
from pitboard.sources import files
from pitboard.sources.archive import Archive, MissingTablesError
from pitboard.sources.keyed_table import KeyedTable
from pitboard.sources.scratch import materialize, materialize_job, scratch_folder
from pitboard.sources.tables import (
    MissingColumnsError,
    committed_table_path,
    read_csv,
    summary_table,
    write_csv,
    write_parquet,
)
from tests.archives import EDGE_CASE_STRINGS
from tests.comparison import assert_rows

SCHEMA = "key bigint, value string"


def test_csv_round_trips_strings_with_spark_and_python_readers(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_STRINGS, "long " * 2000]))
    for _ in range(2):
        written_df = write_csv(summary_table(spark, rows, SCHEMA), tmp_path, "texts")
    assert_rows(written_df, rows)

    parsed_rows = []
    for part_file in (tmp_path / "texts.csv").glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            parsed_rows += [
                (int(row["key"]), row["value"]) for row in csv.DictReader(file)
            ]
    assert sorted(parsed_rows) == rows


def test_external_csv_is_read_by_column_name(spark, tmp_path):
    csv_text = '\ufeffstatus,note,statusId\r\n"a ""b"" c",x,1.0\r\n"\\N",,2\r\nNA,,3\r\n" ",,4\r\n'
    (tmp_path / "status.csv").write_bytes(csv_text.encode())
    statuses_df = Archive(spark, tmp_path).table("statuses", "statusId", text="status")
    assert statuses_df.dtypes == [("statusId", "bigint"), ("text", "string")]
    assert_rows(statuses_df, [(1, 'a "b" c'), (2, None), (3, None), (4, " ")])


@pytest.mark.parametrize("line_end", ["\r\n", "\n", "\r"])
@pytest.mark.parametrize(("suffix", "opener"), [("", open), (".gz", gzip.open)])
def test_read_csv_preserves_quoted_line_breaks(
    spark, tmp_path, line_end, suffix, opener
):
    rows = list(enumerate(EDGE_CASE_STRINGS))
    with opener(
        tmp_path / f"export.csv{suffix}", "wt", encoding="utf-8", newline=""
    ) as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([("key", "value"), *rows])
    assert_rows(read_csv(spark, str(tmp_path), SCHEMA), rows)


def test_fingerprint_changes_after_same_size_edit(spark, tmp_path):
    part_file = tmp_path / "part-0.csv"
    part_file.write_text("1")
    os.utime(part_file, (0, 1_000_000))
    original_fingerprint = files.fingerprint_files(spark, tmp_path)
    assert files.fingerprint_files(spark, tmp_path) == original_fingerprint
    part_file.write_text("2")
    assert files.fingerprint_files(spark, tmp_path) != original_fingerprint


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_read_error_lists_missing_columns(spark, tmp_path, write):
    write(summary_table(spark, [(1,)], "statusId bigint"), tmp_path, "statuses")
    with pytest.raises(MissingColumnsError, match="lacks the columns: status$"):
        Archive(spark, tmp_path).raw("statuses")


def test_require_reports_all_missing_tables(spark, tmp_path):
    (tmp_path / "races.csv").write_text("raceId\n")
    with pytest.raises(MissingTablesError, match="results, drivers$"):
        Archive(spark, tmp_path).require("results", "races", "drivers")


def test_read_rejects_partially_written_table(spark, tmp_path):
    write_csv(spark.range(3), tmp_path, "results")
    (tmp_path / "results.csv" / "_temporary").mkdir()
    with pytest.raises(MissingTablesError, match="partly written"):
        Archive(spark, tmp_path).stored("results")


def test_write_does_not_overwrite_user_files(spark, tmp_path):
    user_files = [tmp_path / "file.csv", tmp_path / "folder.csv" / "notes.txt"]
    user_files[1].parent.mkdir()
    for path in user_files:
        path.write_text("mine")
    for name in ("file", "folder"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), tmp_path, name)
    assert [path.read_text() for path in user_files] == ["mine", "mine"]


def test_failed_write_is_not_committed(spark, tmp_path):
    write_parquet(spark.range(3), tmp_path, "numbers")
    committed_table_path(spark, tmp_path, "numbers.parquet")
    with pytest.raises(Exception, match="power cut"):
        write_parquet(
            spark.range(3).filter("raise_error('power cut') is null"),
            tmp_path,
            "numbers",
        )
    with pytest.raises(FileNotFoundError):
        committed_table_path(spark, tmp_path, "numbers.parquet")


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        root.removeprefix("file:") in file for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 5


def test_materialize_job_keeps_result_and_removes_scratch_tables(spark):
    scratch_files = []

    def job():
        dfs = map_concurrently(
            spark, lambda n: materialize(spark.range(n), "step"), [2, 3]
        )
        scratch_files.extend(file for df in dfs for file in df.inputFiles())
        return dfs[0].union(dfs[1])

    assert materialize_job(spark, job, "result").count() == 5
    assert scratch_files and not any(
        files.exists(spark, file) for file in scratch_files
    )


def test_remove_temp_folder_skips_non_scratch_folder(spark, tmp_path):
    files.remove_temp_folder(spark, tmp_path)
    assert tmp_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "anything")


def test_upserts_replace_by_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_changes=2)
    assert (table.version(), table.read().count()) == (None, 0)
    expected = {}
    for updates in (
        {1: "a", 2: "b"},
        {2: "c", 3: "d"},
        {2: None},
        {1: "e"},
        {},
        {4: "f"},
    ):
        table.upsert(summary_table(spark, updates.items(), SCHEMA))
        expected |= updates
        assert_rows(table.read(), expected.items())
    folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert Path(min(folders)).match("v00000003.*.snapshot")


def test_small_changes_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_changes=2)
    table.upsert(
        spark.range(20_000).selectExpr("id AS key", "sha1(string(id)) AS value")
    )
    for i in range(7):
        table.upsert(summary_table(spark, [(i % 5, str(i))], SCHEMA))
    assert len(list(tmp_path.glob("*.snapshot"))) == 1
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert table.read().count() == 20_000
    assert_rows(table.read().filter("key < 5"), enumerate("56234"))


def test_upsert_ignores_duplicate_and_stale_versions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    for version, value in ((5, "first"), (5, "again"), (4, "stale")):
        table.upsert(summary_table(spark, [(1, value)], SCHEMA), version)
    assert_rows(table.read(), [(1, "first")])


def test_interrupted_upsert_preserves_last_committed_version(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(summary_table(spark, [(1, "safe")], SCHEMA))
    uncommitted_writer = summary_table(spark, [(1, "torn")], SCHEMA).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "v00000001.stopped.changes"))
    assert_rows(table.read(), [(1, "safe")])
    table.upsert(summary_table(spark, [(2, "retried")], SCHEMA))
    assert_rows(table.read(), [(1, "safe"), (2, "retried")])
