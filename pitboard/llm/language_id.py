"""Language identification that models each document as a mixture of languages.

A word is a run of letters, and its likelihood in a language is the product of the likelihoods of
its character trigrams. Expectation-maximisation (EM) estimates each language's mixture weight, i.e.
its share of the document's words. Languages are then added in descending order of weight, and the
set with the highest penalised likelihood is selected (based on Lui, Lau and Baldwin, TACL 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.arrays import (
    lengths_to_bounds,
    to_list_column,
    reduce_rows,
    find_true_runs,
    to_struct_column,
)
from pitboard.llm.characters import LETTER, to_code_points, folding
from pitboard.llm.workers import (
    CHUNK_BYTES,
    map_partitions,
    map_texts,
    chunk_by_bytes,
    sanitize_text,
)

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang string, score double, mixture array<struct<lang string, share double>>"
)

# Trigrams are hashed into buckets, so a model takes 1 MB per language regardless of corpus size.
HASH_BUCKET_BITS = 18
NUM_HASH_BUCKETS = 1 << HASH_BUCKET_BITS
MAX_LANGUAGES = 256

# Adjacent trigrams share two of their three characters, so each counts as 1/3 of an observation.
TRIGRAM_WEIGHT = 1 / 3

# Minimum likelihood of a word relative to its most likely language. Limits the impact of outliers.
WORD_LIKELIHOOD_FLOOR = 1e-4

MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log-likelihoods, with one row per hash bucket and one column per language.

    Each language beyond a document's first is penalised by ``penalty`` plus half the logarithm of
    the word count, in nats.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    penalty: float = 4.0

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
        """Fit a model by counting trigrams per ``lang`` over the full ``text`` of each row.

        Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each
        time. If no usable rows remain, the model has no languages. Raises ``ValueError`` if there
        are more than ``MAX_LANGUAGES`` languages.
        """
        labelled_df = docs.select("lang", sanitize_text("text").alias("text")).dropna(
            subset="lang"
        )
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        table = (
            map_partitions(
                _count_trigrams, labelled_df, "lang string, cell long, count long"
            )
            .groupBy("lang", "cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = sorted(pc.unique(table["lang"]).to_pylist())
        lang_indices = pc.index_in(
            table["lang"], pa.array(languages, table["lang"].type)
        ).to_numpy()
        counts = np.zeros((NUM_HASH_BUCKETS, len(languages)))
        counts[table["cell"].to_numpy(), lang_indices] = table["count"].to_numpy()
        is_observed = counts.any(axis=1)
        smoothed = counts[is_observed] + smoothing
        log_likelihoods = np.zeros(counts.shape, np.float32)
        log_likelihoods[is_observed] = TRIGRAM_WEIGHT * np.log(
            smoothed / smoothed.sum(axis=0)
        )
        return cls(tuple(languages), log_likelihoods)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score`` and ``mixture``, computed over each full text.

        ``mixture`` lists the selected languages by descending share, and ``lang`` is the first one;
        ties are broken by language sort order. ``score`` is its share times the probability that
        no language outside the mixture explains the text better. If the text is null or has no
        letters, or the model has no languages, the result is ``und``, 0 and an empty mixture.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: broadcast_model.value.infer(texts), text, PREDICTION_SCHEMA
        )

    def infer(self, texts: pa.Array) -> pa.Array:
        """Compute the ``predict`` result for one batch of non-null texts."""
        buckets, word_starts, word_bounds = _hash_trigrams(texts)
        word_counts = np.diff(word_bounds)
        is_scorable = (word_counts > 0) & bool(self.languages)
        labels = pa.array([*self.languages, UNDETERMINED])
        weights = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        if is_scorable.any():
            likelihoods = self._word_likelihoods(buckets, word_starts)
            selected_weights, scores[is_scorable] = select_languages(
                likelihoods, word_counts[is_scorable], self.penalty
            )
            weights[is_scorable, :-1] = selected_weights.T
        ranking = np.argsort(-weights, axis=1, kind="stable")
        sorted_weights = np.take_along_axis(weights, ranking, axis=1)
        in_mixture = sorted_weights > 0
        mixture = to_struct_column(
            lang=labels.take(ranking[in_mixture]), share=sorted_weights[in_mixture]
        )
        return to_struct_column(
            lang=labels.take(np.where(is_scorable, ranking[:, 0], len(self.languages))),
            score=scores,
            mixture=to_list_column(mixture, lengths_to_bounds(in_mixture.sum(axis=1))),
        )

    def _word_likelihoods(
        self, buckets: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return likelihoods (languages x words) relative to each word's most likely language."""
        word_sums = np.add.reduceat(
            self.log_likelihoods.take(buckets, axis=0), word_starts
        )
        loglik = np.ascontiguousarray(word_sums.T)
        return np.exp(
            np.maximum(
                loglik - loglik.max(axis=0), np.float32(np.log(WORD_LIKELIHOOD_FLOOR))
            )
        )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose primary language is in ``languages`` (default: all of the model's languages).

    All columns are preserved, and duplicate rows are evaluated independently.
    """
    prediction = model.predict("text")
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang"].isin(allowed_languages) & (prediction["score"] >= min_score)
    )


def select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights (languages x documents) and score of each document's best language set.

    ``likelihoods`` has one row per language and one column per word; ``word_counts`` gives the
    number of columns that belong to each document.
    """
    num_languages = len(likelihoods)
    doc_indices = np.arange(len(word_counts))
    monolingual_loglik = reduce_rows(
        np.add, np.log(likelihoods), lengths_to_bounds(word_counts), np.float64
    )
    full_weights, max_loglik = estimate_mixture_weights(
        likelihoods, word_counts, np.ones((num_languages, len(word_counts)))
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    lang_penalty = penalty + np.log(word_counts) / 2

    weights = np.zeros(monolingual_loglik.shape)
    best_loglik = monolingual_loglik.max(axis=0)
    weights[monolingual_loglik.argmax(axis=0), doc_indices] = 1
    for set_size in range(2, num_languages + 1):
        # The full mixture's likelihood bounds that of any subset, so most documents skip the refit.
        can_improve = max_loglik - (set_size - 1) * lang_penalty > best_loglik
        if not can_improve.any():
            break
        initial_weights = np.where(ranks < set_size, full_weights, 0)[:, can_improve]
        active_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        fitted_weights, loglik = estimate_mixture_weights(
            active_likelihoods, word_counts[can_improve], initial_weights
        )
        penalised_loglik = loglik - (set_size - 1) * lang_penalty[can_improve]
        is_better = penalised_loglik > best_loglik[can_improve]
        improved_docs = doc_indices[can_improve][is_better]
        weights[:, improved_docs], best_loglik[improved_docs] = (
            fitted_weights[:, is_better],
            penalised_loglik[is_better],
        )

    primary_lang = weights.argmax(axis=0)
    excluded_log_ratios = np.where(
        weights > 0,
        -np.inf,
        monolingual_loglik - monolingual_loglik[primary_lang, doc_indices],
    )
    confidence = np.exp(-np.logaddexp.reduce(excluded_log_ratios, axis=0, initial=0.0))
    return weights, weights[primary_lang, doc_indices] * confidence


def estimate_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on all documents at once and return their mixture weights and log-likelihoods.

    A language with an initial weight of 0 stays excluded. Convergence is tracked per document, so
    a document's result does not depend on the rest of the batch.
    """
    bounds, weights = lengths_to_bounds(
        word_counts
    ), initial_weights / initial_weights.sum(axis=0)

    def compute_mixture_likelihoods() -> np.ndarray:
        weighted = np.repeat(weights.astype(np.float32), word_counts, axis=1)
        weighted *= likelihoods
        return weighted.sum(axis=0)

    is_active = np.ones(len(word_counts), bool)
    for _ in range(MAX_ITERATIONS):
        expected_counts = weights * reduce_rows(
            np.add, likelihoods / compute_mixture_likelihoods(), bounds
        )
        new_weights = np.where(
            is_active, expected_counts / expected_counts.sum(axis=0), weights
        )
        is_active, weights = (
            np.abs(new_weights - weights).max(axis=0) > CONVERGENCE_TOLERANCE,
            new_weights,
        )
        if not is_active.any():
            break
    return weights, reduce_rows(
        np.add, np.log(compute_mixture_likelihoods()), bounds, np.float64
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's trigram bucket, the word start offsets and each text's word bounds.

    Trigrams are centred on the character. Non-letters map to bucket 0, which is never counted.
    """
    code_points, bounds = to_code_points(texts)
    letters = folding(LETTER).take(code_points)
    hashes = letters * np.uint32(0x85EBCA6B)
    hashes[1:] += letters[:-1] * np.uint32(0xC2B2AE35)
    hashes[:-1] += letters[1:] * np.uint32(0x9E3779B1)
    is_letter = letters != 0
    word_starts, _ = find_true_runs(is_letter)
    return (
        (hashes >> (32 - HASH_BUCKET_BITS)) * is_letter,
        word_starts,
        np.searchsorted(word_starts, bounds),
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(NUM_HASH_BUCKETS, np.int64)
    )
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_by_bytes(texts, 4 * CHUNK_BYTES):
                buckets, _, _ = _hash_trigrams(texts[chunk])
                counts_by_lang[language.as_py()] += np.bincount(
                    buckets, minlength=NUM_HASH_BUCKETS
                )
    for language, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts[1:]) + 1
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "cell": buckets, "count": counts[buckets]}
        )
