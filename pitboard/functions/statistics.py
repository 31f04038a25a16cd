"""Aggregate expressions that handle empty classes and non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def share(condition: Column) -> Column:
    """Return the fraction of rows, from 0 to 1, that satisfy ``condition``."""
    return F.avg(condition.cast("int"))


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return the fraction of rows in which two boolean columns are equal."""
    return share(actual == predicted)


def precision(actual: Column, predicted: Column) -> Column:
    """Return the fraction of predicted positives that are correct, or 0 if there are none."""
    true_positives = F.count_if(actual & predicted)
    return F.coalesce(F.try_divide(true_positives, F.count_if(predicted)), F.lit(0.0))


def recall(actual: Column, predicted: Column) -> Column:
    """Return the fraction of actual positives that were predicted, or 0 if there are none."""
    return precision(actual=predicted, predicted=actual)


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute difference between two numeric columns."""
    return F.avg(F.abs(actual - predicted))
