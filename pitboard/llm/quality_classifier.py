"""Score document quality with regularized quadratic discriminant analysis (Friedman, JASA 1989).

Good and bad documents are each modeled as a Gaussian over the ``compute_document_statistics``
features. Each class covariance is shrunk towards the pooled covariance and then towards a diagonal,
which keeps it invertible even with few or near-identical examples. Each covariance is factorized
once, and tasks only apply the factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.llm.document_statistics import STATISTICS, compute_document_statistics
from pitboard.llm.workers import (
    CHUNK_BYTES,
    map_partitions,
    map_texts,
    chunk_by_bytes,
    sanitize_text,
)

MIN_QUALITY_SCORE = 0.7
MAX_LABELS = 500_000

# Minimum variance, for features that are constant across the training examples.
VARIANCE_FLOOR = 1e-2


@dataclass(frozen=True)
class Gaussian:
    """The parameters of one class: mean, Cholesky factor of the covariance, and prior."""

    mean: np.ndarray
    factor: np.ndarray
    prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for row, coefficients in enumerate(self.factor):
            whitened[row] -= (coefficients[:row, None] * whitened[:row]).sum(axis=0)
            whitened[row] /= coefficients[row]
        mahalanobis = np.square(whitened).sum(axis=0)
        return (
            np.log(self.prior) - np.log(self.factor.diagonal()).sum() - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian per label: 1 for good documents, 0 for bad ones."""

    classes: dict[int, Gaussian]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.25,
        shrinkage: float = 0.05,
        max_labels: int = MAX_LABELS,
    ) -> QualityModel:
        """Fit the model on the full text of the documents listed in ``labels`` (doc_id, label).

        At most ``max_labels`` labels are sampled by a hash of the id, so they can be broadcast and
        no text is shuffled. Labels with a null id or a value other than 0 or 1, and texts without
        words, are ignored. Neither input is deduplicated, so every duplicate row is counted.
        """
        sampled_labels = (
            labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
            .select("doc_id", F.col("label").cast("int"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
            .limit(max_labels)
        )
        labeled_texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        examples = labeled_texts.select("label", sanitize_text("text").alias("text"))
        partial_sums = map_partitions(_sum_moments, examples, "cell long, total double")
        moments = _zero_moments()
        for cell, total in partial_sums.groupBy("cell").sum("total").collect():
            moments.flat[cell] = total
        return cls.from_moments(moments, pooling, shrinkage)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build the model from each label's summed outer products of (1, features).

        ``pooling`` is the weight of the pooled covariance, and ``shrinkage`` is the weight of the
        diagonal matrix of overall variances.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
        class_stats = {
            label: _summarize_moments(sums)
            for label, sums in enumerate(moments)
            if sums[0, 0]
        }
        if not class_stats:
            return cls({})
        num_examples, _, overall_cov = _summarize_moments(moments.sum(axis=0))
        pooled_cov = (
            sum(count * class_cov for count, _, class_cov in class_stats.values())
            / num_examples
        )
        diagonal_cov = np.diag(np.maximum(overall_cov.diagonal(), VARIANCE_FLOOR))
        classes = {}
        for label, (count, mean, class_cov) in class_stats.items():
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            factor = np.linalg.cholesky(
                (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
            )
            classes[label] = Gaussian(mean, factor, count / num_examples)
        return cls(classes)

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is good, or 0 if it is null or has no words.

        All other texts score 1 if the model was trained without bad examples, and 0 if it was
        trained only on bad examples.
        """
        return map_texts(
            lambda texts: pa.array(self.posterior(compute_document_statistics(texts))),
            text,
            "double",
        )

    def posterior(self, features: np.ndarray) -> np.ndarray:
        """Return the same probabilities as ``score`` from precomputed document statistics."""
        has_words = _has_words(features)
        if len(self.classes) < 2:
            return has_words * float(0 not in self.classes)
        log_bad, log_good = (
            self.classes[label].log_density(features) for label in (0, 1)
        )
        return has_words * np.exp(-np.logaddexp(0, log_bad - log_good))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, preserving all columns and duplicates."""
    return docs.filter(model.score("text") >= min_score)


def _has_words(features: np.ndarray) -> np.ndarray:
    return features[:, STATISTICS.index("words")] > 0


def _zero_moments() -> np.ndarray:
    return np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))


def _summarize_moments(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance."""
    count = sums[0, 0]
    mean = sums[0, 1:] / count
    return count, mean, sums[1:, 1:] / count - np.outer(mean, mean)


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = _zero_moments()
    for batch in batches:
        labels = batch["label"].to_numpy()
        for chunk in chunk_by_bytes(batch["text"], CHUNK_BYTES):
            features = compute_document_statistics(batch["text"][chunk])
            augmented = np.column_stack([np.ones(len(features)), features])
            for label in (0, 1):
                class_rows = augmented[(labels[chunk] == label) & _has_words(features)]
                moments[label] += np.einsum("ij,ik->jk", class_rows, class_rows)
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})
