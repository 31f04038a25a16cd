"""A merge-on-read Parquet table that supports upserts by primary key without a full rewrite."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitboard.operators.ranking import latest_per_key
from pitboard.sources import files
from pitboard.sources.scratch import materialize
from pitboard.sources.tables import is_committed, summary_table

SNAPSHOT = "snapshot"
CHANGES = "changes"

# Compaction includes commits up to this size, or up to twice the total size of all newer commits.
SMALL_COMMIT_BYTES = 1 << 18


class _Commit(NamedTuple):
    """A folder holding the net changes for versions ``since`` through ``version``."""

    since: int
    version: int
    path: str


class KeyedTable:
    """A table with a non-null primary key, stored as a snapshot plus incremental changes.

    Each upsert writes one new commit folder and modifies no others, so an interrupted write leaves
    the previous version readable. Beyond ``max_changes`` commits, an upsert also compacts the most
    recent commits of comparable size, so small changes never rewrite a large snapshot. Superseded
    folders are no longer read and may be expired. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 8,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.max_changes = max_changes

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        commits = self._commits()
        return commits[-1].version if commits else None

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._current(self._commits())

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct column with each key's current row, or null for a new key.

        ``df`` is materialized once. Its key range prunes the scans, and the planner knows its
        size, so a small batch is broadcast and only the matching rows are shuffled.
        """
        commits = self._commits()
        if not commits:
            return df.withColumn("stored", F.lit(None).cast(self.schema))
        df = materialize(df, "changes")
        leading_key = F.col(self.keys[0])
        in_range = leading_key.between(
            *df.agg(F.min(leading_key), F.max(leading_key)).first()
        )
        matched_df = (
            self._versions(commits).filter(in_range).join(df, self.keys, "left_semi")
        )
        latest_row = F.max_by(F.struct(*self.schema.names), "_version").alias("stored")
        return df.join(
            matched_df.groupBy(*self.keys).agg(latest_row), self.keys, "left"
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows in ``df``, whose keys must be unique.

        ``version`` defaults to the next version. An upsert at or below the current version is
        skipped, which makes batch replays idempotent.
        """
        commits = self._commits()
        if version is None:
            version = commits[-1].version + 1 if commits else 0
        if commits and version <= commits[-1].version:
            return
        df = df.to(self.schema)
        to_compact = self._due_for_compaction(commits)
        suffix = CHANGES
        if to_compact:
            df = self._overlay(self._current(to_compact), df)
            suffix = f"{to_compact[0].since}.{suffix}"
        if to_compact == commits:
            suffix = SNAPSHOT
        # Use a unique folder per attempt to avoid partial output from a failed write.
        folder = files.join_path(
            self.path, f"v{version:08d}.{uuid.uuid4().hex}.{suffix}"
        )
        df.sortWithinPartitions(*self.keys).write.parquet(folder)

    def _commits(self) -> list[_Commit]:
        """List the latest committed snapshot and the active commits after it, oldest first."""
        names = files.list_names(self.spark, self.path, f"v*.{{{SNAPSHOT},{CHANGES}}}")
        commits: list[_Commit] = []
        for name in sorted(names, key=lambda name: -int(name[1 : name.index(".")])):
            version, _, *since, commit_type = name[1:].split(".")
            start_version = int(since[0] if since else version)
            commit = _Commit(
                start_version, int(version), files.join_path(self.path, name)
            )
            is_superseded = commits and commit.version >= commits[-1].since
            if not is_superseded and is_committed(self.spark, commit.path):
                commits.append(commit)
                if commit_type == SNAPSHOT:
                    break
        return commits[::-1]

    def _due_for_compaction(self, commits: list[_Commit]) -> list[_Commit]:
        if len(commits) <= self.max_changes:
            return []
        sizes = [files.total_size(self.spark, commit.path) for commit in commits]
        start = len(commits) - 1
        while start and sizes[start - 1] <= max(
            SMALL_COMMIT_BYTES, 2 * sum(sizes[start:])
        ):
            start -= 1
        return commits[start:]

    def _current(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return summary_table(self.spark, [], self.schema)
        base_commit, *later_commits = commits
        if not later_commits:
            return self._load(base_commit)
        updates_df = latest_per_key(
            self._versions(later_commits), self.keys, "_version"
        )
        return self._overlay(self._load(base_commit), updates_df.drop("_version"))

    def _versions(self, commits: list[_Commit]) -> DataFrame:
        commit_dfs = [
            self._load(c).withColumn("_version", F.lit(c.version)) for c in commits
        ]
        return reduce(DataFrame.unionByName, commit_dfs)

    def _overlay(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            df.join(updates_df, self.keys, "left_anti")
            .unionByName(updates_df)
            .select(*df.columns)
        )

    def _load(self, commit: _Commit) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(commit.path)
