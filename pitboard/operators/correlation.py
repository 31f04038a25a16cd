"""Pairwise correlations of many columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from pitboard.sources.tables import summary_table


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each pair of non-null columns, as ``(feature_a, feature_b, n, r)``.

    ``df`` is scanned twice: once for the means and once for the centred cross products. Plain
    sums stay within whole-stage codegen, whereas one ``corr`` aggregate per pair would not. ``r``
    is null if either column is constant. This is detected by comparing min and max, because
    rounding can leave a constant column with a tiny variance.
    """
    names = sorted(columns)
    stat_exprs = (
        f"struct(avg(`{name}`), min(`{name}`) < max(`{name}`))" for name in names
    )
    n, *summaries = df.selectExpr("count(*)", *stat_exprs).first()
    means = {
        name: mean
        for name, (mean, varies) in zip(names, summaries, strict=True)
        if varies
    }

    centred_df = df.select(
        *((df[name] - mean).alias(name) for name, mean in means.items())
    )
    sum_exprs = {
        (a, b): f"sum(`{a}` * `{b}`)"
        for a, b in combinations_with_replacement(means, 2)
    }
    totals = centred_df.selectExpr(*sum_exprs.values()).first() if sum_exprs else ()
    products = dict(zip(sum_exprs, totals, strict=True))

    def compute_pearson(a: str, b: str) -> float | None:
        if (a, b) not in products:
            return None
        return max(
            -1.0, min(1.0, products[a, b] / math.sqrt(products[a, a] * products[b, b]))
        )

    correlations = [(a, b, n, compute_pearson(a, b)) for a, b in combinations(names, 2)]
    schema = "feature_a string, feature_b string, n bigint, r double"
    return summary_table(df.sparkSession, correlations, schema)
