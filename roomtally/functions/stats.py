"""Aggregates that return a well-defined value or null for constant and single-row groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def has_variation(col: Column | str) -> Column:
    """Return whether a group has at least two distinct values.

    Compares min and max because rounding error can give a constant group a nonzero variance.
    """
    return F.min(col) < F.max(col)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    std_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_variation(x) & has_variation(y), try_divide(covar_pop(x, y), std_product)
    )


def mae(label: Column, estimate: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(estimate - label))


def mse(label: Column, estimate: Column) -> Column:
    """Return the mean squared error."""
    return avg(F.pow(estimate - label, 2))


def rmse(label: Column, estimate: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(label, estimate))


def r2(label: Column, estimate: Column) -> Column:
    """Return the coefficient of determination (R-squared), or null for fewer than two rows.

    If the labels are constant, the score is 1 when every estimate is exact and 0 otherwise.
    """
    mean_sq_error = mse(label, estimate)
    score = when(has_variation(label), 1 - try_divide(mean_sq_error, var_pop(label)))
    return when(
        count(estimate) >= 2, score.otherwise((mean_sq_error == 0).cast("double"))
    )


def error_metrics(label: Column, estimate: Column, prefix: str = "") -> list[Column]:
    """Return the `mae`, `rmse` and `r2` aggregates, aliased with an optional prefix."""
    metrics = {"mae": mae, "rmse": rmse, "r2": r2}
    return [
        metric(label, estimate).alias(prefix + name) for name, metric in metrics.items()
    ]
