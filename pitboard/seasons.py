"""Chronological ordering of race entries and the train/test split by season."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chronological sort key for entries. The row id breaks ties, so the order is deterministic.
ENTRY_ORDER = ("year", "round", "positionOrder", "resultId")

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)


@dataclass(frozen=True)
class Seasons:
    """Inclusive year ranges for the training split and the later test split."""

    train: tuple[int, int] = (2017, 2022)
    test: tuple[int, int] = (2023, 2024)

    def __post_init__(self) -> None:
        if not self.train[0] <= self.train[1] < self.test[0] <= self.test[1]:
            raise ValueError(
                f"seasons must run forwards, training before test: {self.train}, {self.test}"
            )

    def covers(self, *splits: str) -> Column:
        """Return a ``year`` filter for the given splits that supports predicate pushdown."""
        year_ranges = {TRAIN: self.train, TEST: self.test}
        condition = F.lit(False)
        for split in splits:
            condition |= F.col("year").between(*year_ranges[split])
        return condition

    def split(self) -> Column:
        """Return the split that ``year`` belongs to, or null if it is in neither."""
        return F.when(self.covers(TRAIN), TRAIN).when(self.covers(TEST), TEST)


DEFAULT_SEASONS = Seasons()
