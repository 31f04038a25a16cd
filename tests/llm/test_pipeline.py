"""Test per-stage and end-to-end pipeline output on a corpus with injected data quality issues."""

from __future__ import annotations

import pytest

import corpus_pipeline
from pitboard.llm.corpus import read_documents
from pitboard.sources.tables import summary_table, write_parquet
from tests.llm.test_quality_classifier import make_low_quality_text
from tests.llm.texts import corpus, generate_prose

CLEAN_TEXTS = [generate_prose(seed, 100 + 20 * seed) for seed in range(29)] + [
    generate_prose(29, 20_000)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        *((doc_id, text, "xx") for doc_id, text in enumerate(CLEAN_TEXTS)),
        *((100 + seed, make_low_quality_text(seed), "xx") for seed in range(12)),
        *[(200, None, None), (201, "", "xx"), (202, "1 2 3", "xx")],
        *[
            (3, CLEAN_TEXTS[3], "xx"),
            (300, CLEAN_TEXTS[4].replace(" ", "  "), None),
            (None, CLEAN_TEXTS[5], "xx"),
        ],
        (400, CLEAN_TEXTS[6] + "\nOne more line.", "xx"),
    ]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id in [*range(1, 30, 2), *range(100, 109)]
    ]
    write_parquet(corpus(spark, rows, "lang string"), path, "documents")
    write_parquet(
        summary_table(spark, labels, "doc_id long, quality int"), path, "labels"
    )
    return path


def test_each_stage_drops_expected_documents(spark, folder, tmp_path):
    pieces_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert {row.doc_id for row in pieces_df.collect()} == set(range(30))

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [
        spark.read.parquet(str(tmp_path / f"{name}.parquet")) for name in stage_names
    ]
    assert [df.count() for df in stage_dfs] == [46, 34, 31, 30]
    assert all(df.schema == read_documents(spark, folder).schema for df in stage_dfs)

    part_files = sorted(tmp_path.rglob("part-*"))
    assert (
        corpus_pipeline.run(spark, folder, str(tmp_path)).count() == pieces_df.count()
    )
    assert sorted(tmp_path.rglob("part-*")) == part_files


def test_handles_empty_corpus(spark, tmp_path):
    write_parquet(corpus(spark, [], "lang string"), tmp_path, "documents")
    write_parquet(
        summary_table(spark, [], "doc_id long, quality int"), tmp_path, "labels"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
