"""Test language mixture detection using held-out accuracy and an exhaustive subset search."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitboard.llm.corpus import read_documents
from pitboard.llm.language_id import LanguageModel, filter_by_language, select_languages
from pitboard.llm.queries import document_languages
from tests.llm.texts import EDGE_CASE_TEXTS, corpus, generate_prose

ALPHABETS = {"north": "aeiklmnst", "south": "aeobcdrsñ", "east": "аеиклмнст"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, 400, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(5)
    ]
    invalid_rows = [
        (None, None, "west"),
        (7, "123", "west"),
        (8, generate_prose(8, 50), None),
    ]
    return LanguageModel.fit(corpus(spark, rows + invalid_rows, "lang string"))


def predict_languages(spark, model, texts):
    predictions_df = corpus(spark, enumerate(texts)).select(
        "doc_id", model.predict("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_estimates_language_proportions_in_mixed_document(spark, model):
    north, south, east = (
        generate_prose(50, n, ALPHABETS[lang])
        for lang, n in zip(ALPHABETS, (60, 30, 10))
    )
    text_with_foreign_word = (
        f"{generate_prose(51, 30_000, ALPHABETS['south']).upper()} kilt"
    )
    mixed, monolingual = predict_languages(
        spark, model, [f"{south} {east} {north}", text_with_foreign_word]
    )
    assert [component.lang for component in mixed.mixture] == ["north", "south", "east"]
    assert [component.share for component in mixed.mixture] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.02
    )
    assert (mixed.lang, mixed.score) == ("north", pytest.approx(0.6, abs=0.02))
    assert [tuple(component) for component in monolingual.mixture] == [("south", 1.0)]


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("east", "north", "south")
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        assert (prediction.lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= prediction.score <= 1


def test_unknown_script_ties_with_low_score(spark, model):
    [prediction] = predict_languages(spark, model, ["שלום"])
    assert (prediction.lang, prediction.score) == ("east", pytest.approx(1 / 3))


def test_language_selection_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 80, 40)
    true_languages = np.concatenate(
        [rng.choice(3, n, p=rng.dirichlet([0.4] * 3)) for n in lengths]
    )
    likelihoods = rng.uniform(0.001, 0.05, (3, len(true_languages))).astype(np.float32)
    likelihoods[true_languages, np.arange(len(true_languages))] = 1

    def penalized_log_likelihood(word_likelihoods):
        weights = np.ones(len(word_likelihoods)) / len(word_likelihoods)
        for _ in range(300):
            weights *= (word_likelihoods / (weights @ word_likelihoods)).mean(axis=1)
        penalty = 4 + np.log(word_likelihoods.shape[1]) / 2
        return (
            np.log(weights @ word_likelihoods).sum()
            - (len(word_likelihoods) - 1) * penalty
        )

    subsets = [
        list(s) for size in (1, 2, 3) for s in itertools.combinations(range(3), size)
    ]
    mixture_weights, _ = select_languages(likelihoods, lengths, 4)
    for weights, word_likelihoods in zip(
        mixture_weights.T, np.split(likelihoods, np.cumsum(lengths)[:-1], axis=1)
    ):
        assert np.flatnonzero(weights).tolist() == max(
            subsets, key=lambda s: penalized_log_likelihood(word_likelihoods[s])
        )


def test_filter_preserves_columns_and_duplicates(spark, model):
    north, south = (
        generate_prose(60, 40, ALPHABETS[lang]) for lang in ("north", "south")
    )
    docs_df = corpus(
        spark, [(1, north), (1, north), (None, south), (3, None), (4, "שלום")]
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [1, 1, None]
    assert filter_by_language(docs_df, model, languages=["south"]).count() == 1


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = corpus(spark, [], "lang string")
    empty_model = LanguageModel.fit(empty_df)
    assert filter_by_language(empty_df, empty_model).collect() == []
    assert predict_languages(spark, empty_model, ["some words"]) == [("und", 0.0, [])]


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    accuracy = F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
    assert predictions_df.filter("held_out").agg(accuracy).first()[0] > 0.97


def test_fit_scans_text_column_once(spark, sample_dir, executed_plans):
    LanguageModel.fit(read_documents(spark, sample_dir))
    scans = [
        line for line in "\n".join(executed_plans()).splitlines() if "FileScan" in line
    ]
    assert sum("text:string" in scan for scan in scans) == 1
