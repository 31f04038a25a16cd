"""Classifier calibration: predicted probabilities compared with observed event rates."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboard.models.forest import PODIUM, POINTS
from pitboard.operators.distributions import unpivot_metrics
from pitboard.sources.tables import summary_table

NUM_BINS = 10


def build_calibration_table(
    scored_df: DataFrame, num_bins: int = NUM_BINS
) -> DataFrame:
    """Compute the observed event rate per classifier and equal-width probability bin.

    A well-calibrated model has a ``hit_rate`` close to ``mean_probability`` in every bin. Empty
    bins are included with null rates. ``base_rate`` is the event rate over all of ``scored_df``.
    """
    outcomes = {
        target.name: {"probability": F.col(target.output), "hit": F.col(target.label)}
        for target in (PODIUM, POINTS)
    }
    bin_index = F.least(
        F.floor(F.col("probability") * num_bins).cast("int"), F.lit(num_bins - 1)
    )
    bin_stats_df = (
        scored_df.select(unpivot_metrics("model", outcomes))
        .groupBy("model", bin_index.alias("band"))
        .agg(
            F.count("*").alias("entries"),
            F.sum("hit").alias("hits"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    all_bins = product(outcomes, range(num_bins))
    model_window = Window.partitionBy("model")
    base_rate = F.try_divide(
        F.sum("hits").over(model_window), F.sum("entries").over(model_window)
    )
    return (
        summary_table(scored_df.sparkSession, all_bins, "model string, band int")
        .join(bin_stats_df, ["model", "band"], "left")
        .fillna(0, subset=["entries", "hits"])
        .select(
            *("model", "band", "entries", "hits"),
            F.try_divide("hits", "entries").alias("hit_rate"),
            "mean_probability",
            base_rate.alias("base_rate"),
        )
    )
