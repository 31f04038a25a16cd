"""Fit a two-way additive effects model with many subjects and few conditions.

The model is ``outcome = condition effect + subject effect``, fitted by least squares with a ridge
penalty on the subject effects. Given the condition effects, each subject's effect has a closed
form. Substituting it leaves one linear equation per condition, which the conjugate gradient method
solves in a few iterations. Subjects stay distributed throughout; as with any linear model in Spark,
only the coefficient vector of the conditions is held on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboard.sources.scratch import materialize
from pitboard.sources.tables import summary_table

# Checked before the vector of condition effects is built on the driver and broadcast.
MAX_CONDITIONS = 1_000_000


class NotConvergedError(RuntimeError):
    """Raised when the solver reaches its iteration limit before meeting the tolerance."""


def adjusted_means(
    df: DataFrame,
    subject_col: str,
    condition_col: str,
    outcome_col: str,
    penalty: float,
    tolerance: float = 1e-5,
    max_passes: int = 200,
) -> DataFrame:
    """Estimate subject outcomes under average conditions, as ``(subject_col, entries, adjusted)``.

    ``condition_col`` must be an integer column. The fit stops once every effect is provably within
    ``tolerance`` of the exact solution, or raises ``NotConvergedError`` after ``max_passes``.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive for the solution to be unique")
    subject_window = Window.partitionBy("subject")
    cells_df = (
        df.groupBy(
            F.col(subject_col).alias("subject"), F.col(condition_col).alias("condition")
        )
        .agg(F.count("*").alias("n"), F.sum(outcome_col).alias("total"))
        .withColumn("damped_n", F.sum("n").over(subject_window) + penalty)
        .withColumn(
            "damped_mean", F.sum("total").over(subject_window) / F.col("damped_n")
        )
        .persist()
    )
    try:
        fitted_df, mean_condition_effect = _fit_condition_effects(
            cells_df, penalty, tolerance, max_passes
        )
        subject_effect = F.sum(
            (F.col("total") - F.col("n") * F.col("effect")) / F.col("damped_n")
        )
        adjusted_df = fitted_df.groupBy(F.col("subject").alias(subject_col)).agg(
            F.sum("n").alias("entries"),
            (subject_effect + mean_condition_effect).alias("adjusted"),
        )
        return materialize(adjusted_df, "effects")
    finally:
        cells_df.unpersist()


def _fit_condition_effects(
    cells_df: DataFrame, penalty: float, tolerance: float, max_passes: int
) -> tuple[DataFrame, float]:
    """Return ``cells_df`` with the fitted condition ``effect``, and its row-weighted mean."""
    n = F.col("n")
    linear_system = (
        cells_df.groupBy("condition")
        .agg(
            F.sum(n).alias("n"),
            (F.sum("total") / F.sum(n)).alias("start"),
            F.sum(F.col("total") - n * F.col("damped_mean")).alias("target"),
            F.sum(n * penalty / F.col("damped_n")).alias("row_sum"),
        )
        .limit(MAX_CONDITIONS + 1)
        .toArrow()
    )
    if linear_system.num_rows > MAX_CONDITIONS:
        raise ValueError(
            f"more than {MAX_CONDITIONS} conditions; are these the right columns?"
        )
    conditions = linear_system["condition"].to_pylist()
    counts, initial_guess, rhs, row_sums = (
        column.to_numpy() for column in linear_system.columns[1:]
    )

    def join_effects(effects: np.ndarray) -> DataFrame:
        pairs = zip(conditions, effects.tolist(), strict=True)
        effects_df = summary_table(
            cells_df.sparkSession, pairs, "condition bigint, effect double"
        )
        return cells_df.join(F.broadcast(effects_df), "condition")

    def matvec(effects: np.ndarray) -> np.ndarray:
        subject_total = F.sum(n * F.col("effect")).over(Window.partitionBy("subject"))
        contribution = n * (F.col("effect") - subject_total / F.col("damped_n"))
        contributions_df = join_effects(effects).select(
            "condition", contribution.alias("part")
        )
        sums = dict(contributions_df.groupBy("condition").sum("part").collect())
        return np.array([sums[condition] for condition in conditions])

    # The matrix has no positive off-diagonal entries, so a residual of at most ``tolerance``
    # times the row sums bounds the error of every effect by ``tolerance``.
    effects = _conjugate_gradients(
        matvec, rhs, initial_guess, counts, tolerance * row_sums, max_passes
    )
    return join_effects(effects), float(effects @ counts / max(counts.sum(), 1))


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    initial_guess: np.ndarray,
    preconditioner: np.ndarray,
    residual_tolerance: np.ndarray,
    max_passes: int,
) -> np.ndarray:
    solution = initial_guess
    residual = rhs - matvec(initial_guess)
    direction = np.zeros_like(initial_guess)
    previous_rho = 1.0
    passes = 0
    while not np.all(np.abs(residual) <= residual_tolerance):
        if passes == max_passes:
            raise NotConvergedError(
                f"the effects did not settle within {max_passes} passes"
            )
        rho = residual @ (residual / preconditioner)
        direction = residual / preconditioner + direction * rho / previous_rho
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_rho, passes = rho, passes + 1
    return solution
