"""Test random forest training, tuning, evaluation and persistence."""

from __future__ import annotations
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from pitboard.features.modeling import FEATURES, build_leak_free_inputs
from pitboard.models.calibration import build_calibration_table
from pitboard.models.forest import (
    PODIUM,
    POINTS,
    POSITION,
    ForestSettings,
    Trainer,
    assemble_features,
)
from pitboard.models.workload import Layout, TrainingWorkload
from pitboard.sources.archive import Archive
from pitboard.sources.tables import summary_table
from tests.archives import records, write_archive
from tests.comparison import assert_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=5)


@pytest.fixture(scope="module")
def planted(spark):
    """Build entries where finishing position equals grid position; the other features are noise."""
    rng = np.random.default_rng(11)
    rows = [
        (
            i,
            2020,
            i // 20,
            i % 20 + 1,
            int(i % 20 < 3),
            0,
            i % 20 + 1,
            *rng.random(7).tolist(),
        )
        for i in range(600)
    ]
    base_schema = (
        "resultId bigint, year int, round int, positionOrder int, top3 int, top10 int, "
    )
    return summary_table(
        spark, rows, base_schema + ", ".join(f"{name} double" for name in FEATURES)
    )


@pytest.fixture(scope="module")
def blurred(planted):
    """Add enough noise to the grid position in ``planted`` to produce deep trees."""
    return planted.withColumn("grid", F.col("grid") + F.pmod(F.hash("resultId"), 25))


def collect_predictions(forest, df):
    scored_df = forest.score(assemble_features(df)).orderBy("resultId")
    return [row[0] for row in scored_df.select(forest.target.output).collect()]


def area_under_curve(labels, scores) -> float:
    positive = scores[labels == 1].to_numpy()[:, None]
    negative = scores[labels == 0].to_numpy()
    return (positive > negative).mean() + (positive == negative).mean() / 2


def test_forest_learns_synthetic_signal(planted):
    forest = Trainer(planted.filter("round < 20")).fit(
        POSITION, ForestSettings(30, max_depth=6)
    )
    assert [subforest.getNumTrees for subforest in forest.groves] == [25, 5]
    held_out_predictions = collect_predictions(forest, planted.filter("round = 25"))
    assert held_out_predictions == pytest.approx(range(1, 21), abs=0.3)
    importances = forest.importances()
    assert importances["grid"] > 0.99
    assert sum(importances.values()) == pytest.approx(1)


def test_forest_prefix_matches_smaller_forest_regardless_of_partitioning(planted):
    large_forest = Trainer(planted).fit(PODIUM, ForestSettings(50, max_depth=3))
    small_forest = Trainer(planted.repartition(7)).fit(
        PODIUM, ForestSettings(25, max_depth=3)
    )
    prefix_scores_df = large_forest.score_first(
        assemble_features(planted), {25: "first"}
    ).orderBy("resultId")
    assert [row["first"] for row in prefix_scores_df.collect()] == collect_predictions(
        small_forest, planted
    )
    assert collect_predictions(large_forest, planted) != collect_predictions(
        small_forest, planted
    )


def test_forest_is_independent_of_shuffle_partition_count(spark, planted, configure):
    noise_exprs = [
        f"hash(id, {index}) % 100 AS {name}" for index, name in enumerate(FEATURES)
    ]
    train_df = spark.range(60_000).selectExpr(
        "id AS resultId", "id % 20 AS positionOrder", *noise_exprs
    )
    predictions = []
    for num_partitions in ("1", "8"):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        predictions.append(
            collect_predictions(
                Trainer(train_df).fit(POSITION, ForestSettings(3, 4)), planted
            )
        )
    assert predictions[0] == predictions[1]


def test_partition_count_scales_with_row_count():
    row_counts = (1, 50_000, 100_000, 200_000, 1_000_000, 10_000_000, 60_000_000)
    assert [Layout().partitions(row_count) for row_count in row_counts] == [
        1,
        1,
        2,
        4,
        4,
        10,
        60,
    ]


def test_repartitioning_preserves_all_training_rows(planted):
    trainer = Trainer(planted, Layout(partition_rows=10))
    partition_sizes = trainer.rows.groupBy(F.spark_partition_id()).count().collect()
    assert (len(partition_sizes), sum(size for _, size in partition_sizes)) == (4, 600)


def test_deep_trees_reduce_concurrency_on_large_datasets(spark):
    def get_concurrency(row_count: int, depth: int) -> int:
        return TrainingWorkload.of(spark, row_count, max_depth=depth).concurrent_groves

    assert get_concurrency(1_000_000, 20) == 1 < get_concurrency(1_000_000, 10)
    assert get_concurrency(1_000, 20) == get_concurrency(1_000, 10)


def test_deep_subforests_train_concurrently_once_model_size_is_known(
    planted, monkeypatch
):
    deep_settings = ForestSettings(75, max_depth=15)
    original_fit = RandomForestClassifier.fit
    expected = collect_predictions(Trainer(planted).fit(PODIUM, deep_settings), planted)
    # At this node size, only one subforest of complete trees fits in the heap.
    monkeypatch.setattr("pitboard.models.workload.NODE_BYTES", 1 << 20)
    fitted_subforests = []
    barrier = Barrier(2, timeout=60)

    def fit_with_barrier_after_first(estimator, df):
        if fitted_subforests:
            barrier.wait()
        subforest = original_fit(estimator, df)
        fitted_subforests.append(subforest)
        return subforest

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_with_barrier_after_first)
    assert (
        collect_predictions(Trainer(planted).fit(PODIUM, deep_settings), planted)
        == expected
    )


def test_small_subforest_does_not_increase_concurrency_for_potentially_larger_trees(
    planted, monkeypatch
):
    monkeypatch.setattr("pitboard.models.workload.NODE_BYTES", 1 << 20)
    trainer = Trainer(planted)
    base_settings = ForestSettings(25, 10, 5)
    assert trainer.room_for(POINTS, base_settings) == 1
    trainer.fit(POINTS, base_settings, F.col("resultId") < 3)
    assert trainer.room_for(POINTS, base_settings) == 1

    trainer = Trainer(planted)
    trainer.fit(POINTS, base_settings)
    assert trainer.room_for(POINTS, ForestSettings(150, 9, 7)) > 1
    assert trainer.room_for(POSITION, base_settings) == 1
    for larger_tree_params in ((25, 11, 5), (25, 10, 2), (25, 10, 5, 64)):
        assert trainer.room_for(POINTS, ForestSettings(*larger_tree_params)) == 1


def test_size_estimate_extrapolates_from_few_trees_to_full_subforest(
    blurred, monkeypatch
):
    monkeypatch.setattr("pitboard.models.workload.NODE_BYTES", 1 << 20)
    trainer = Trainer(blurred)
    trainer.fit(POSITION, ForestSettings(1, max_depth=15))
    assert trainer.room_for(POSITION, ForestSettings(25, max_depth=15)) == 1


def test_cache_pressure_disables_concurrency_and_node_id_caching(spark):
    assert TrainingWorkload.of(spark, 1_000).cache_node_ids
    assert TrainingWorkload.of(spark, 60_000_000) == TrainingWorkload(
        1, cache_node_ids=False
    )


def test_prefers_node_id_caching_over_concurrency_when_cores_stay_busy(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)

    def make_workload(row_count: int, cache_bytes_per_row: int) -> TrainingWorkload:
        monkeypatch.setattr(
            "pitboard.models.workload._cache_bytes",
            lambda _: row_count * cache_bytes_per_row,
        )
        return TrainingWorkload.of(spark, row_count)

    assert make_workload(10_000_000, 1_400) == TrainingWorkload(2, cache_node_ids=True)
    assert make_workload(10_000_000, 1_000) == TrainingWorkload(4, cache_node_ids=False)
    assert make_workload(5_000_000, 1_400) == TrainingWorkload(5, cache_node_ids=False)


@pytest.mark.parametrize("target", [PODIUM, POSITION])
def test_node_id_caching_does_not_change_predictions(planted, target):
    trainer = Trainer(
        planted.withColumn("grid", F.col("grid") + 9 * F.col("team_form"))
    )
    cached = trainer.fit(target, SMALL_FOREST_SETTINGS)
    trainer.workload = TrainingWorkload(1, cache_node_ids=False)
    uncached = trainer.fit(target, SMALL_FOREST_SETTINGS)
    assert [forest.groves[0].getCacheNodeIds() for forest in (cached, uncached)] == [
        True,
        False,
    ]
    assert collect_predictions(uncached, planted) == collect_predictions(
        cached, planted
    )


def test_more_bins_give_finer_splits(planted):
    trainer = Trainer(planted)
    coarse_forest, fine_forest = (
        trainer.fit(POSITION, ForestSettings(1, 8, max_bins=n)) for n in (2, 64)
    )
    race_df = planted.filter("round = 0")
    assert collect_predictions(fine_forest, race_df) == pytest.approx(range(1, 21))
    assert collect_predictions(coarse_forest, race_df) != pytest.approx(
        range(1, 21), abs=1
    )


def test_calibration_table_matches_hand_computed_values(spark):
    rows = [(1.0, 1, 0.0, 1), (0.9, 0, 0.05, 0), (0.3, 0, 0.1, 1), (0.0, 0, 0.1, 1)]
    scored_df = summary_table(
        spark, rows, "p_podium double, top3 int, p_points double, top10 int"
    )
    calibration_df = build_calibration_table(scored_df)
    assert (
        calibration_df.filter("entries = 0 AND hits = 0 AND hit_rate IS NULL").count()
        == 15
    )
    assert_rows(
        calibration_df.filter("entries > 0"),
        [
            ("podium", 0, 1, 0, 0.0, 0.0, 0.25),
            ("podium", 3, 1, 0, 0.0, 0.3, 0.25),
            ("podium", 9, 2, 1, 0.5, 0.95, 0.25),
            ("points", 0, 2, 1, 0.5, 0.025, 0.75),
            ("points", 1, 2, 2, 1.0, 0.1, 0.75),
        ],
    )


def test_leak_free_driver_features_exclude_current_round(spark, tmp_path):
    results = records("raceId positionOrder", (1, 1), (1, 3), (2, 9), (3, 4), (3, 5))
    races = records("round", (1,), (1,), (2,))
    standings = records("raceId points", (1, 25.0), (2, 27.0))
    archive_dir = write_archive(
        tmp_path, results=results, races=races, driver_standings=standings
    )
    inputs_df = build_leak_free_inputs(Archive(spark, archive_dir))
    expected_form = (9 + 3 * 0.7 + 1 * 0.49) / 2.19
    assert_rows(
        inputs_df.select("round", "driver_form", "driver_points_pre_race"),
        [(1, 15.0, 0.0)] * 3 + [(2, expected_form, 27.0)] * 2,
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_gives_constant_probability(planted, label):
    forest = Trainer(planted.withColumn("top10", F.lit(label))).fit(
        POINTS, SMALL_FOREST_SETTINGS
    )
    assert set(collect_predictions(forest, planted)) == {label}


def test_contains_rejects_forests_with_different_splits_or_sampling(planted):
    trainer = Trainer(planted, Layout(histogram_mb=1))
    full_settings = ForestSettings(50, 9)
    for params in ((50, 10), (75, 3), (30, 3), (50, 3, 5), (50, 3, 2, 64), (50, 7)):
        assert not trainer.contains(PODIUM, full_settings, ForestSettings(*params))
    assert trainer.contains(POSITION, full_settings, ForestSettings(50, 7))
