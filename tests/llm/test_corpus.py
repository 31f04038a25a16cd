"""Test reading a corpus from different file layouts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitboard.llm.corpus import read_documents
from pitboard.sources.tables import write_parquet
from tests.llm.texts import corpus, get_executed_plan, generate_prose

ROWS = [
    *((seed, generate_prose(seed, 200)) for seed in range(200)),
    (None, None),
    (None, None),
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("pitboard.llm.corpus.MIN_TASK_BYTES", 1 << 14)


def test_single_file_is_repartitioned_without_losing_rows(spark, tmp_path):
    write_parquet(corpus(spark, ROWS).coalesce(1), tmp_path, "documents")
    docs_df = read_documents(spark, tmp_path).select(
        "doc_id", "text", F.spark_partition_id()
    )
    rows = docs_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(ROWS)
    assert len({row[2] for row in rows}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


@pytest.mark.parametrize("parts, split", [(2, "128m"), (1, "32k")])
def test_table_with_multiple_splits_is_not_shuffled(
    spark, configure, tmp_path, parts, split
):
    write_parquet(corpus(spark, ROWS).repartition(parts), tmp_path, "documents")
    configure({"spark.sql.files.maxPartitionBytes": split})
    assert "Exchange" not in get_executed_plan(read_documents(spark, tmp_path))
