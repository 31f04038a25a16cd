"""MLlib random forests, trained as ensembles of subforests (``groves``).

The trees of a forest are independent, so a forest is equivalent to the average of several smaller
ones. MLlib trains one tree level per Spark job and leaves the executors idle between jobs. Training
a few subforests concurrently uses that idle time, keeps the model state sent to each task small,
and lets tuning reuse the first 100 trees of a 150-tree forest as a 100-tree model.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping
from dataclasses import dataclass, replace
from threading import BoundedSemaphore

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboard.features.modeling import FEATURES
from pitboard.functions.statistics import accuracy, mean_absolute_error
from pitboard.models.workload import (
    DEFAULT_LAYOUT,
    TREES_PER_SUBFOREST,
    NODE_HEADROOM,
    ResizableSemaphore,
    Layout,
    TrainingWorkload,
    estimate_subforest_capacity,
    estimate_max_nodes,
)
from pitboard.session import map_concurrently
from pitboard.sources.scratch import checkpoint

SubforestModel = RandomForestClassificationModel | RandomForestRegressionModel
SubforestEstimator = RandomForestClassifier | RandomForestRegressor

SEED = 42
FEATURE_VECTOR_COLUMN = "_features"
CLASSIFIER_FEATURES_PER_SPLIT = math.isqrt(len(FEATURES))

# Similar rows reach the same tree nodes, so sorting them together reduces cache misses.
ROW_LAYOUT_COLUMNS = ("driver_track_history", "grid", "resultId")

# Declaring both classes saves MLlib a scan and keeps two probabilities if one class is absent.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Target:
    """A prediction target, with its label column (``label``) and prediction column (``output``)."""

    name: str
    label: str
    output: str
    is_class: bool

    def predicted_class(self) -> Column:
        """Return whether the classifier's predicted probability exceeds 0.5."""
        return F.col(self.output) > 0.5

    def quality(self, prediction: Column | None = None) -> Column:
        """Return the evaluation metric: accuracy for a classifier, else mean absolute error."""
        prediction = F.col(self.output) if prediction is None else prediction
        if self.is_class:
            return accuracy(F.col(self.label) == 1, prediction > 0.5)
        return mean_absolute_error(F.col(self.label), prediction)


PODIUM = Target("podium", "top3", "p_podium", is_class=True)
POINTS = Target("points", "top10", "p_points", is_class=True)
POSITION = Target("position", "positionOrder", "predicted_pos", is_class=False)
TARGETS = (PODIUM, POINTS, POSITION)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``min_split`` is the minimum number of rows needed to split a node. Each feature has fewer than
    ``max_bins`` candidate thresholds; more bins approach exact splits at a proportional time cost.
    """

    trees: int = 150
    max_depth: int = 10
    min_split: int = 2
    max_bins: int = 32

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or self.max_depth < 0
            or self.min_split < 2
            or self.max_bins < 2
        ):
            raise ValueError(f"impossible forest: {self}")

    @property
    def min_leaf(self) -> int:
        """Minimum rows per child node, MLlib's closest equivalent to ``min_split``."""
        return math.ceil(self.min_split / 2)

    def grows_as_far_as(self, other: ForestSettings) -> bool:
        """Return whether these settings allow every split that ``other`` allows."""
        is_as_permissive = (
            self.max_depth >= other.max_depth and self.min_leaf <= other.min_leaf
        )
        return is_as_permissive and self.max_bins == other.max_bins


FULL_FOREST = ForestSettings()

# For what-if runs, which score far more rows than they train on.
LIGHT_FOREST = ForestSettings(trees=50, max_depth=8)


@dataclass(frozen=True)
class Forest:
    """An ensemble of fitted subforests whose trees vote with equal weight."""

    target: Target
    groves: tuple[SubforestModel, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction to assembled rows: a probability for a classifier, else the mean."""
        n_trees = sum(subforest.getNumTrees for subforest in self.groves)
        return self.score_first(df, {n_trees: self.target.output})

    def score_first(self, df: DataFrame, output_cols: Mapping[int, str]) -> DataFrame:
        """Add a prediction from the first n trees for each tree count n in ``output_cols``.

        The first n trees are identical to an n-tree forest trained with the same settings.
        """
        scored_df = df
        votes = F.lit(0.0)
        n_trees = 0
        predictions = []
        for subforest in self.groves:
            scored_df = subforest.transform(scored_df)
            if self.target.is_class:
                votes += vector_to_array(F.col(subforest.getRawPredictionCol()))[1]
            else:
                votes += F.col(subforest.getPredictionCol()) * subforest.getNumTrees
            n_trees += subforest.getNumTrees
            if n_trees in output_cols:
                predictions.append((votes / n_trees).alias(output_cols[n_trees]))
        if len(predictions) < len(output_cols):
            raise ValueError(
                f"not all of {list(output_cols)} trees are whole groves of this forest"
            )
        return scored_df.select(*df.columns, *predictions)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the impurity reduction, averaged over the trees."""
        weighted_sum = sum(
            model.featureImportances.toArray() * model.getNumTrees
            for model in self.groves
        )
        return dict(
            zip(
                FEATURES,
                (weighted_sum / (np.sum(weighted_sum) or 1)).tolist(),
                strict=True,
            )
        )


def assemble_features(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Add the feature vector column used as model input."""
    return VectorAssembler(
        inputCols=list(features), outputCol=FEATURE_VECTOR_COLUMN
    ).transform(df)


def unpack_features(df: DataFrame) -> DataFrame:
    """Expand the assembled feature vector into one column per feature."""
    values = vector_to_array(F.col(FEATURE_VECTOR_COLUMN))
    return df.withColumns({name: values[i] for i, name in enumerate(FEATURES)})


class Trainer:
    """Fits any number of forests on one checkpointed copy of the training data.

    Training is deterministic for the same rows and ``layout``, regardless of how the input is
    stored or the session is configured. The checkpoint also truncates lineage, which keeps the
    upstream query plan out of MLlib's many small tasks.
    """

    def __init__(self, df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> None:
        self.spark = df.sparkSession
        self.layout = layout
        self.row_count = df.count()
        if not self.row_count:
            raise ValueError("there are no training rows; check the season ranges")
        self.workload = TrainingWorkload.of(self.spark, self.row_count, layout)
        partitioned_df = df.repartition(layout.partitions(self.row_count), "resultId")
        self.rows = checkpoint(
            assemble_features(
                partitioned_df.sortWithinPartitions(*ROW_LAYOUT_COLUMNS)
            ).drop(*FEATURES)
        )
        self._running = BoundedSemaphore(self.workload.concurrent_groves)
        self._running_at_depth: dict[int, ResizableSemaphore] = {}
        self._grove_nodes: dict[tuple[Target, ForestSettings], list[int]] = {}

    def room_for(self, target: Target, settings: ForestSettings) -> int:
        """Estimate how many subforests with these settings fit in the heap during training.

        Trees are assumed complete until a fitted subforest provides a node count, which is scaled
        to the full dataset. Deep trees are usually far smaller, because pure nodes are not split.
        """
        observed_node_counts = [
            max(node_counts)
            for (
                fitted_target,
                fitted_settings,
            ), node_counts in self._grove_nodes.copy().items()
            if node_counts
            and fitted_target == target
            and fitted_settings.grows_as_far_as(settings)
        ]
        n_nodes = min(
            [
                estimate_max_nodes(self.row_count, settings.max_depth),
                *observed_node_counts,
            ]
        )
        return estimate_subforest_capacity(self.spark, n_nodes, self.layout)

    def concurrent_forests(self, target: Target, settings: ForestSettings) -> int:
        """Return how many forests to run concurrently so that training overlaps with scoring.

        A fitted forest uses about as much heap as a subforest in training.
        """
        capacity = self.room_for(target, settings)
        concurrent_subforests = self.workload.concurrent_groves
        if capacity > concurrent_subforests:
            return self.workload.concurrent_forests + 1
        return replace(self.workload, concurrent_groves=capacity).concurrent_forests

    def contains(
        self, target: Target, larger: ForestSettings, smaller: ForestSettings
    ) -> bool:
        """Return whether the top levels of the first subforests of ``larger`` equal ``smaller``.

        A classifier samples the same features at any depth limit as long as it splits one whole
        level at a time.
        """
        same_splits = (smaller.min_leaf, smaller.max_bins) == (
            larger.min_leaf,
            larger.max_bins,
        )
        tree_counts = (
            *range(TREES_PER_SUBFOREST, larger.trees, TREES_PER_SUBFOREST),
            larger.trees,
        )
        shared_depth = larger.max_depth
        if target.is_class:
            shared_depth = min(
                shared_depth,
                self.layout.whole_levels(
                    CLASSIFIER_FEATURES_PER_SPLIT * larger.max_bins
                ),
            )
        depths = (*range(shared_depth + 1), larger.max_depth)
        return (
            same_splits and smaller.trees in tree_counts and smaller.max_depth in depths
        )

    def fit(
        self, target: Target, settings: ForestSettings, condition: Column | None = None
    ) -> Forest:
        """Train a forest on all rows, or on those matching ``condition``. Thread-safe."""
        train_df = self.rows if condition is None else self.rows.filter(condition)
        metadata = BINARY_LABEL_METADATA if target.is_class else {}
        label = F.col(target.label).cast("double").alias("label", metadata=metadata)
        labeled_df = train_df.select(label, FEATURE_VECTOR_COLUMN)
        train_fraction = 1 if condition is None else train_df.count() / self.row_count
        semaphore = self._running_at_depth.setdefault(
            settings.max_depth, ResizableSemaphore()
        )
        node_counts = self._grove_nodes.setdefault((target, settings), [])

        def fit_subforest(estimator: SubforestEstimator) -> SubforestModel:
            with semaphore.limited_to(
                lambda: self.room_for(target, settings)
            ), self._running:
                subforest = estimator.setCacheNodeIds(self.workload.cache_node_ids).fit(
                    labeled_df
                )
                nodes_per_tree = (
                    subforest.totalNumNodes / subforest.getNumTrees / train_fraction
                )
                node_counts.append(
                    math.ceil(NODE_HEADROOM * TREES_PER_SUBFOREST * nodes_per_tree)
                )
                return subforest

        estimators = _build_estimators(target, settings, self.layout)
        return Forest(
            target, tuple(map_concurrently(self.spark, fit_subforest, estimators))
        )


def _build_estimators(
    target: Target, settings: ForestSettings, layout: Layout
) -> list[SubforestEstimator]:
    """Build one estimator per subforest, each with its own seed derived from ``SEED``.

    A classifier considers the square root of the number of features at each split; a regressor
    considers all of them.
    """
    rng = random.Random(SEED)
    estimators = []
    for first_tree in range(0, settings.trees, TREES_PER_SUBFOREST):
        output_col = f"_votes_{first_tree}"
        common_params = {
            "featuresCol": FEATURE_VECTOR_COLUMN,
            "numTrees": min(TREES_PER_SUBFOREST, settings.trees - first_tree),
            "maxDepth": settings.max_depth,
            "minInstancesPerNode": settings.min_leaf,
            "maxBins": settings.max_bins,
            "maxMemoryInMB": layout.histogram_mb,
            "checkpointInterval": 20,
            "seed": rng.getrandbits(31) if first_tree else SEED,
        }
        if target.is_class:
            subset_strategy = str(CLASSIFIER_FEATURES_PER_SPLIT)
            estimator = RandomForestClassifier(
                featureSubsetStrategy=subset_strategy, **common_params
            )
            estimator.setRawPredictionCol(output_col).setProbabilityCol(
                ""
            ).setPredictionCol("")
        else:
            estimator = RandomForestRegressor(
                featureSubsetStrategy="all", **common_params
            )
            estimator.setPredictionCol(output_col)
        estimators.append(estimator)
    return estimators
