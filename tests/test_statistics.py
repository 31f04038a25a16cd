"""Test densities, quantiles, histograms and fitted effects against reference calculations."""

from __future__ import annotations

import numpy as np
import pytest

from pitboard.operators.correlation import compute_correlations
from pitboard.operators.density import (
    APPROX_TERMS,
    EvaluationGrid,
    density_peaks,
    kernel_density,
)
from pitboard.operators.distributions import (
    describe,
    equal_width_histogram,
    value_frequencies,
)
from pitboard.operators.effects import NotConvergedError, adjusted_means
from pitboard.sources.tables import summary_table
from tests.comparison import assert_rows

RNG = np.random.default_rng(3)
SAMPLES = {
    "bell": RNG.normal(210, 15, 3000),
    "two humps": np.concatenate([RNG.normal(0, 1, 500), RNG.normal(30, 0.1, 500)]),
    "outlier": np.append(RNG.normal(200, 0.01, 4000), 900),
    "pair": np.array([-1.0, 4.0]),
    "constant": np.full(50, 0.1),
    "single": np.array([7.0]),
}


def sample_table(spark, samples):
    rows = [
        (name, float(value)) for name, values in samples.items() for value in values
    ]
    return summary_table(spark, rows, "name string, v double")


def reference_density(values: np.ndarray, x: np.ndarray) -> np.ndarray:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2)
    density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    return np.where(density < 1e-12, 0, density)


def test_kernel_density_matches_reference_including_tails(spark):
    curves = kernel_density(
        sample_table(spark, SAMPLES), "v", EvaluationGrid(400, margin=0.5), ["name"]
    )
    curves = dict(list(curves.toPandas().sort_values("i").groupby("name")))
    assert set(curves) == set(SAMPLES) - {"constant", "single"}
    for name, curve in curves.items():
        values = SAMPLES[name]
        x = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 400
        )
        np.testing.assert_allclose(curve.x, x, atol=1e-10)
        np.testing.assert_allclose(
            curve.density, reference_density(values, x), rtol=1e-10
        )


def test_approximate_density_is_within_error_bound(spark):
    curves_df = kernel_density(
        sample_table(spark, SAMPLES), "v", EvaluationGrid(500), ["name"], APPROX_TERMS
    )
    for name, curve in curves_df.toPandas().groupby("name"):
        exact_density = reference_density(SAMPLES[name], curve.x.to_numpy())
        assert curve.density.min() >= 0
        assert (
            np.abs(curve.density - exact_density).max() <= 0.002 * exact_density.max()
        )


def test_density_peaks_breaks_ties_by_lowest_value(spark):
    samples = {"lopsided": [1, 2, 2, 3, 7], "mirrored": [0] * 50 + [10] * 50}
    curves_df = kernel_density(
        sample_table(spark, samples), "v", EvaluationGrid(1000), ["name"]
    )
    expected = [("lopsided", 5, 2.021021, 0.173477), ("mirrored", 100, 0.0, 0.099708)]
    assert_rows(density_peaks(curves_df, ["name"]), expected, tolerance=1e-5)


def test_describe_matches_numpy_and_ignores_non_finite_values(spark):
    large_sample = np.concatenate([RNG.normal(1e9, 3, 2000), np.full(1000, 1e9)])
    small_sample = np.array([1.0, 2.0, 4.0, 8.0])
    padded = [*small_sample, np.inf, -np.inf, np.nan] + [None] * (len(large_sample) - 7)
    df = summary_table(
        spark, zip(large_sample, padded, strict=True), "wide double, few double"
    )
    expected = [
        (
            name,
            len(v),
            v.mean(),
            v.std(ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, v in (("wide", large_sample), ("few", small_sample))
    ]
    assert_rows(describe(value_frequencies(df)), expected)


@pytest.mark.parametrize(
    "values", [range(11), [5, 5, 5], [-30, -27, -21, 0], RNG.integers(-900, 9000, 500)]
)
def test_histograms_match_numpy(spark, values):
    df = summary_table(
        spark, [(int(v), 1) for v in values], "value int, entries bigint"
    )
    counts, edges = np.histogram(values, bins=10)
    expected = [(i, edges[i], edges[i + 1], int(counts[i])) for i in range(10)]
    assert_rows(equal_width_histogram(df, 10), expected)


def test_correlations_match_numpy_and_are_null_for_constant_column(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id", "0.1d as flat", "-id * id as down"
    )
    negative_corr = np.corrcoef(np.arange(1000), -(np.arange(1000) ** 2))[0, 1]
    expected = [
        ("down", "flat", None),
        ("down", "id", negative_corr),
        ("flat", "id", None),
    ]
    assert_rows(compute_correlations(df, df.columns).drop("n"), expected)


@pytest.fixture
def starts():
    """Return driver IDs, grid positions and finishes, with faster drivers starting near the front.

    Driver 0 accounts for about a third of the starts. Driver 39 always starts from a grid
    position that no other driver uses.
    """
    rng = np.random.default_rng(5)
    drivers = np.where(rng.random(3000) < 1 / 3, 0, rng.integers(1, 40, 3000))
    grid = np.where(
        drivers == 39, 20, np.clip(drivers // 2 + rng.integers(-2, 3, 3000), 0, 19)
    )
    return drivers, grid, 1 + (grid + drivers // 3 + rng.integers(0, 8, 3000)) // 2


def fit_effects(spark, starts, **options):
    df = summary_table(
        spark, np.column_stack(starts).tolist(), "d bigint, s int, finish int"
    )
    return adjusted_means(df, "d", "s", "finish", penalty=10, **options)


def test_effects_match_ridge_solution(spark, starts):
    drivers, grid, finishes = starts
    design = np.hstack([np.eye(40)[drivers], np.eye(21)[grid]])
    penalty = np.diag([10.0] * 40 + [0.0] * 21)
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ finishes)
    mean_grid_effect = solution[40:][grid].mean()
    expected = [
        (d, int((drivers == d).sum()), solution[d] + mean_grid_effect)
        for d in range(40)
    ]
    assert_rows(fit_effects(spark, starts), expected, tolerance=1e-4)


def test_fit_raises_when_not_converged(spark, starts):
    with pytest.raises(NotConvergedError):
        fit_effects(spark, starts, max_passes=1)
