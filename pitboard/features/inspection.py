"""Checks on the model inputs before training: correlations and drift between the splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.features.modeling import FEATURES, build_model_inputs
from pitboard.operators.correlation import compute_correlations
from pitboard.operators.distributions import unpivot_metrics
from pitboard.seasons import DEFAULT_SEASONS, SPLITS, TRAIN, Seasons
from pitboard.sources.archive import Archive
from pitboard.sources.scratch import materialize


def feature_correlations(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Compute pairwise correlations of features and finishing position in the training seasons."""
    train_df = build_model_inputs(Archive(spark, data_dir), seasons, TRAIN)
    numeric_df = materialize(train_df.select(*FEATURES, "positionOrder"), "training")
    return compute_correlations(numeric_df, numeric_df.columns)


def split_feature_summary(
    spark: SparkSession, data_dir: str, seasons: Seasons = DEFAULT_SEASONS
) -> DataFrame:
    """Compute summary statistics for each feature and label per split, to detect drift."""
    metrics_by_column = {
        column: {
            "n": F.count("*"),
            "mean": F.avg(column),
            "stddev": F.stddev_samp(column),
            "min_value": F.min(column).cast("double"),
            "max_value": F.max(column).cast("double"),
        }
        for column in (*FEATURES, "positionOrder", "top3", "top10")
    }
    df = build_model_inputs(Archive(spark, data_dir), seasons, *SPLITS)
    return df.groupBy("split").agg(unpivot_metrics("column_name", metrics_by_column))
