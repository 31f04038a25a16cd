"""Test the QDA quality classifier against the reference formula and on held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitboard.llm.corpus import read_quality_labels
from pitboard.llm.document_statistics import STATISTICS, compute_document_statistics
from pitboard.llm.quality_classifier import (
    VARIANCE_FLOOR,
    QualityModel,
    filter_by_quality,
)
from pitboard.llm.queries import quality_scores
from pitboard.sources.tables import summary_table
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, generate_prose


def make_low_quality_text(seed):
    """Generate synthetic low-quality text."""
    text = generate_prose(seed, 30 + seed % 50)
    return [text.upper().replace(" ", "!! "), text.replace(" ", "### "), "again " * 60][
        seed % 3
    ]


TEXTS = [generate_prose(n, 20 + 5 * n) for n in range(40)] + [
    make_low_quality_text(n) for n in range(20)
]
LABELS = np.array([1] * 40 + [0] * 20)


def make_labels_df(spark, rows):
    return summary_table(spark, rows, "doc_id long, label int")


def score_texts(spark, model, texts):
    scored_df = corpus(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = corpus(
        spark, [*enumerate(TEXTS), (60, None), (61, "unlabelled"), (None, "no id")]
    )
    label_rows = [*enumerate(LABELS.tolist()), (60, 1), (61, None), (None, 0), (99, 1)]
    return QualityModel.fit(
        docs_df, make_labels_df(spark, label_rows), pooling=0.3, shrinkage=0.1
    )


def test_document_statistics_for_short_text():
    [values] = compute_document_statistics(pa.array(["Ab ab ab ab\n12 #."]))
    assert len(values) == len(STATISTICS)
    assert np.expm1(values[:3]) == pytest.approx([6, 2, 3])
    expected_ratios = [1 / 18, 2 / 22, 1 / 22, 1 / 22, 2 / 16, 1 / 16, 2 / 16]
    assert np.sin(values[3:]) ** 2 == pytest.approx(expected_ratios)


def test_log_densities_match_reference_formula(model):
    features = compute_document_statistics(pa.array(TEXTS))
    class_covs = [np.cov(features[LABELS == label].T, bias=True) for label in (0, 1)]
    diagonal = np.diag(np.maximum(features.var(axis=0), VARIANCE_FLOOR))
    for label, prior in enumerate([1 / 3, 2 / 3]):
        covariance = (
            0.9
            * (0.7 * class_covs[label] + 0.3 * (class_covs[0] + 2 * class_covs[1]) / 3)
            + 0.1 * diagonal
        )
        centred = features - features[LABELS == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        expected = np.log(prior) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        assert model.classes[label].log_density(features) == pytest.approx(expected)


def test_edge_case_texts_get_valid_scores(spark, model):
    scores = score_texts(spark, model, [*EDGE_CASE_TEXTS, generate_prose(1, 50_000)])
    assert scores[:4] == [0, 0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)


def test_filter_preserves_columns_and_duplicates(spark, model):
    docs_df = corpus(
        spark,
        [(1, generate_prose(100, 80))] * 2
        + [(2, make_low_quality_text(100)), (3, None), (4, make_low_quality_text(101))],
    )
    assert filter_by_quality(docs_df, model).collect() == docs_df.take(2)
    assert filter_by_quality(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("marks", "expected"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)])
def test_fit_handles_missing_classes(spark, marks, expected):
    degenerate_model = QualityModel.fit(
        corpus(spark, enumerate(TEXTS)), make_labels_df(spark, marks)
    )
    assert score_texts(spark, degenerate_model, ["some words", ""]) == [expected, 0]


def test_fit_respects_max_labels(spark):
    docs_df = corpus(spark, enumerate(TEXTS))
    labels_df = make_labels_df(spark, enumerate(LABELS.tolist()))
    assert len(QualityModel.fit(docs_df, labels_df, max_labels=1).classes) == 1


def test_held_out_accuracy(spark, sample_dir):
    scored_df = quality_scores(spark, sample_dir).join(
        read_quality_labels(spark, sample_dir), "doc_id"
    )
    accuracy = F.avg((F.col("predicted") == F.col("label")).cast("int"))
    assert scored_df.filter("held_out").agg(accuracy).first()[0] > 0.95
