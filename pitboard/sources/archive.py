"""A folder of racing tables, each stored as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from pitboard.session import map_concurrently
from pitboard.sources import files
from pitboard.sources.schemas import TABLES
from pitboard.sources.scratch import materialize, scratch_folder
from pitboard.sources.tables import (
    csv_header,
    read_csv,
    require_columns,
    repartition_large_files,
    text_schema,
    write_parquet,
)

logger = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")

# Set to "true" if no CSV value contains a line break. Files can then be split across tasks.
SINGLE_LINE_CSV = "spark.pitboard.csv.singleLine"

SHORT_CSV_LINE_BYTES = 64


class MissingTablesError(FileNotFoundError):
    """Raised when required tables are missing or only partly written."""


class Archive:
    """Lazy reader for an archive's raw and cleaned tables, looked up by name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Archive:
        """Return ``source`` if it is already an archive, otherwise open the folder it names."""
        return source if isinstance(source, Archive) else cls(spark, source)

    def __contains__(self, name: str) -> bool:
        return self._file_name(name) is not None

    def reopen(self) -> Archive:
        """Return a new archive with a refreshed file listing, for long-running jobs."""
        return Archive(self.spark, self.folder)

    def require(self, *names: str) -> Archive:
        """Fail fast if any of the given tables are missing, listing them all in the error."""
        if missing := [name for name in names if name not in self]:
            raise MissingTablesError(
                f"{self.folder} lacks the tables: {', '.join(missing)}"
            )
        return self

    def path(self, name: str) -> str:
        """Return the path of a table's file or folder."""
        self.require(name)
        return files.join_path(self.folder, self._file_name(name))

    def stored(self, name: str) -> DataFrame:
        """Read a table with the columns found in its files. CSV fields are read as strings."""
        if name not in self._stored:
            path = self.path(name)
            if files.exists(self.spark, files.join_path(path, "_temporary")):
                raise MissingTablesError(f"{path} is only partly written")
            reader = (
                self._read_export if self._is_csv(name) else self.spark.read.parquet
            )
            self._stored[name] = reader(path)
        return self._stored[name]

    def estimated_rows(self, name: str) -> int:
        """Return a table's row count. For CSV, overestimate it from file size to avoid parsing."""
        if self._is_csv(name):
            return files.total_size(self.spark, self.path(name)) // SHORT_CSV_LINE_BYTES
        return self.stored(name).count()

    def raw(self, name: str, *columns: str) -> DataFrame:
        """Read declared columns (all by default) as their declared types, without cleaning."""
        spec = TABLES[name]
        columns = columns or tuple(spec.columns)
        stored_df = self.stored(name)
        require_columns(stored_df.columns, columns, self.path(name))
        if self._is_csv(name):
            return spec.from_text(stored_df, columns)
        return stored_df.to(spec.stored_schema(*columns))

    def table(self, name: str, /, *columns: str, **renames: str) -> DataFrame:
        """Read cleaned columns, e.g. ``table("races", "raceId", race_name="name")``."""
        raw_df = self.raw(name, *dict.fromkeys([*columns, *renames.values()]))
        return TABLES[name].cleaned(raw_df, *columns, **renames)

    def derived(self, build_fn: Callable[[Archive], DataFrame]) -> DataFrame:
        """Build a table used by several reports. A ``SharedArchive`` computes it only once."""
        return build_fn(self)

    def columnar(self, *names: str) -> Archive:
        """Return an archive with the given tables as Parquet, to avoid repeated CSV parsing."""
        self.require(*names)
        if not any(self._is_csv(name) for name in names):
            return self
        folder = scratch_folder(self.spark, "archive")

        def convert_to_parquet(name: str) -> None:
            declared_columns = [
                c for c in self.stored(name).columns if c in TABLES[name].columns
            ]
            write_parquet(self.raw(name, *declared_columns), folder, name)

        map_concurrently(self.spark, convert_to_parquet, names)
        return Archive(self.spark, folder)

    def load(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the stored tables by name, skipping missing ones with a warning."""
        tables = {}
        for name in names:
            if name in self:
                tables[name] = self.stored(name)
            else:
                logger.warning(
                    "table %s is missing from %s and was skipped", name, self.folder
                )
        return tables

    def _read_export(self, path: str) -> DataFrame:
        schema = text_schema(csv_header(self.spark, path))
        if self.spark.conf.get(SINGLE_LINE_CSV, "false") == "true":
            return read_csv(self.spark, path, schema, multi_line=False)
        return repartition_large_files(read_csv(self.spark, path, schema), path)

    def _is_csv(self, name: str) -> bool:
        return self.path(name).endswith(".csv")

    @cached_property
    def _listing(self) -> frozenset[str]:
        return frozenset(files.list_names(self.spark, self.folder))

    def _file_name(self, name: str) -> str | None:
        stems = (name, *TABLES[name].aliases) if name in TABLES else (name,)
        candidates = (f"{stem}.{extension}" for stem in stems for extension in FORMATS)
        return next(
            (candidate for candidate in candidates if candidate in self._listing), None
        )


class SharedArchive(Archive):
    """An archive shared by multiple reports, which may run on different threads.

    The columns in ``columns_by_table`` are read and cleaned once per table, and each derived
    table is materialized on first access.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **columns_by_table: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        base_archive = Archive(spark, folder)
        self._cleaned = {
            name: materialize(base_archive.table(name, *columns), name)
            for name, columns in columns_by_table.items()
        }
        self._derived: dict[Callable, DataFrame] = {}
        self._locks: dict[Callable, Lock] = {}

    def table(self, name: str, /, *columns: str, **renames: str) -> DataFrame:
        """Read cleaned columns from the materialized copy, falling back to ``Archive.table``."""
        if (df := self._cleaned.get(name)) is None:
            return super().table(name, *columns, **renames)
        return df.select(
            *columns, *(df[old].alias(new) for new, old in renames.items())
        )

    def derived(self, build_fn: Callable[[Archive], DataFrame]) -> DataFrame:
        """Return the result of ``build_fn``, materializing it on first access."""
        with self._locks.setdefault(build_fn, Lock()):
            if build_fn not in self._derived:
                self._derived[build_fn] = materialize(build_fn(self), "shared")
            return self._derived[build_fn]


# Input to a report: an archive or the path of its folder.
Source = Archive | str
