"""Means and co-moments: the sufficient statistics for scaling and least squares.

Spark computes them in a single pass, optionally per group. Groups can then be merged arithmetically,
so fitting a model for every day, room or feature subset needs no further pass over the data.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_date

from roomtally.functions.columns import quoted

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Directions whose variance is below this fraction of the largest are treated as exactly collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Moments:
    """Mergeable summary statistics. `scatter` sums the products of deviations from the mean."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> Moments:
        """Return the moments of an empty dataset."""
        zeros = np.zeros(len(columns))
        return cls(
            tuple(columns), 0, zeros, np.diag(zeros), zeros + np.inf, zeros - np.inf
        )

    @classmethod
    def parse(cls, columns: Sequence[str], summary: Mapping) -> Moments:
        """Parse a `moments_agg` result. Raise `ValueError` if any column has infinite values."""
        count = summary["n"]
        if not count:
            return cls.empty(columns)
        low = np.array(summary["low"])
        high = np.array(summary["high"])
        if infinite_columns := np.array(columns)[
            np.isinf(low) | np.isinf(high)
        ].tolist():
            raise ValueError(
                f"These columns hold infinite values: {', '.join(infinite_columns)}"
            )
        upper = np.zeros((len(columns), len(columns)))
        upper[np.triu_indices(len(columns))] = summary["covariance"]
        # Use exact values for constant columns, since rounding error would give them nonzero variance.
        has_variance = low < high
        scatter = (
            (upper + np.triu(upper, 1).T) * np.outer(has_variance, has_variance) * count
        )
        mean = np.where(has_variance, np.array(summary["total"]) / count, low)
        return cls(tuple(columns), count, mean, scatter, low, high)

    @classmethod
    def merge(
        cls, columns: Sequence[str], partial_moments: Iterable[Moments]
    ) -> Moments:
        """Merge partial moments into the moments of the combined dataset."""
        return sum(partial_moments, cls.empty(columns))

    def summary(self) -> dict:
        """Serialize to the format that `parse` reads, so a task can return moments to Spark."""
        covariance = self.scatter[np.triu_indices(len(self.columns))] / self.count
        arrays = {"total": self.mean * self.count, "low": self.low, "high": self.high}
        return {"n": self.count, **arrays, "covariance": covariance}

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            self.columns,
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def select(self, columns: Sequence[str]) -> Moments:
        """Return the moments for a subset of the columns."""
        indices = [self.columns.index(name) for name in columns]
        mean = self.mean[indices]
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.count,
            mean,
            scatter,
            self.low[indices],
            self.high[indices],
        )

    @property
    def deviation(self) -> np.ndarray:
        """Each column's population standard deviation."""
        return np.sqrt(np.diag(self.scatter) / max(self.count, 1))

    def least_squares(self) -> tuple[float, np.ndarray]:
        """Regress the last column on the others and return the intercept and weights.

        Uses the minimum-norm solution on standardized columns, so collinear columns share their
        weight and constant columns get zero weight.
        """
        stddev = self.deviation[:-1]
        inv_stddev = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
        gram = self.scatter[:-1, :-1] * np.outer(inv_stddev, inv_stddev)
        gram_pinv = np.linalg.pinv(gram, _COLLINEARITY_TOLERANCE, hermitian=True)
        weights = inv_stddev * (gram_pinv @ (self.scatter[:-1, -1] * inv_stddev))
        return float(self.mean[-1] - weights @ self.mean[:-1]), weights

    def rmse(self, intercept: float, weights: np.ndarray) -> float:
        """Return the RMSE, over the summarized rows, of a linear model predicting the last column."""
        residual_weights = np.append(weights, -1.0)
        variance = max(
            residual_weights @ self.scatter @ residual_weights / self.count, 0.0
        )
        return float(
            np.sqrt(variance + (intercept + residual_weights @ self.mean) ** 2)
        )


def moments_agg(columns: Sequence[str]) -> Column:
    """Build the aggregate expression for `Moments`. The columns must be non-null doubles."""
    names = [quoted(name) for name in columns]
    covariances = [
        f"var_pop({a})" if a == b else f"covar_pop({a}, {b})"
        for a, b in combinations_with_replacement(names, 2)
    ]
    exprs_by_field = {
        field: [f"{function}({name})" for name in names]
        for field, function in (("total", "sum"), ("low", "min"), ("high", "max"))
    } | {"covariance": covariances}
    arrays_sql = ", ".join(
        f"array({', '.join(exprs)}) AS {field}"
        for field, exprs in exprs_by_field.items()
    )
    return expr(f"struct(count(*) AS n, {arrays_sql}) AS summary")


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns` over the whole DataFrame."""
    return Moments.parse(columns, df.agg(moments_agg(columns)).first()[0])


def compute_daily_moments(
    df: DataFrame, time_column: str, columns: Sequence[str]
) -> dict[date, Moments]:
    """Compute the moments for each date, in date order. `time_column` must be non-null."""
    daily_summaries = (
        df.groupBy(to_date(time_column)).agg(moments_agg(columns)).collect()
    )
    return {
        day: Moments.parse(columns, summary) for day, summary in sorted(daily_summaries)
    }
