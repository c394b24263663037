"""Linear models: ordinary least squares, Huber regression and per-room simple regression."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, sqrt, try_divide, var_pop, when

from roomtally.functions.columns import quoted
from roomtally.functions.stats import has_variation
from roomtally.ml.features import (
    OCCUPANCY_TASK,
    Scaler,
    PredictionTask,
    fill_missing,
    number,
)
from roomtally.ml.model import (
    Model,
    build_formula_stage,
    get_scaled_column_names,
    build_scaling_stage,
)
from roomtally.ml.moments import Moments, compute_moments
from roomtally.sources.workspace import materialize, create_literal_df

# Residuals above this threshold (in people) are penalized linearly rather than quadratically.
HUBER_THRESHOLD = 2.0
_HUBER_TOLERANCE = 1e-9
_HUBER_MAX_PASSES = 200


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A linear model over scaled features. The first element of `coefficients` is the intercept."""

    scaler: Scaler
    coefficients: np.ndarray

    @classmethod
    def least_squares(cls, moments: Moments) -> LinearFit:
        """Regress the last column of `moments` on the others using ordinary least squares."""
        scaler = Scaler.of(moments, moments.columns[:-1])
        _, weights = moments.least_squares()
        return cls(scaler, np.array([moments.mean[-1], *weights * scaler.deviations]))

    @property
    def terms(self) -> tuple[str, ...]:
        """The term names, in coefficient order."""
        return ("intercept", *self.scaler.features)

    def formula(self) -> str:
        """Return the prediction as a SQL expression over the scaled columns."""
        pairs = zip(
            self.coefficients, ["1", *get_scaled_column_names(self.scaler)], strict=True
        )
        return " + ".join(
            f"{number(coefficient)} * {name}" for coefficient, name in pairs
        )

    def model(self) -> Model:
        """Convert the fit to a `Model` that can be used for scoring and saved."""
        stages = [build_scaling_stage(self.scaler), build_formula_stage(self.formula())]
        return Model(self.scaler.features, PipelineModel(stages))


def fit_linear(moments: Moments) -> Model:
    """Fit an ordinary least squares model from precomputed moments."""
    if not moments.count:
        return Model.untrained(moments.columns[:-1])
    return LinearFit.least_squares(moments).model()


def coefficient_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return each term's least-squares `coefficient` (scaled) and `raw_coefficient` (unscaled)."""
    fit, (intercept, weights) = (
        LinearFit.least_squares(moments),
        moments.least_squares(),
    )
    rows = zip(fit.terms, fit.coefficients, [intercept, *weights], strict=True)
    return create_literal_df(
        spark, rows, "term string, coefficient double, raw_coefficient double"
    )


def fit_huber(
    df: DataFrame,
    task: PredictionTask = OCCUPANCY_TASK,
    threshold: float = HUBER_THRESHOLD,
) -> tuple[LinearFit, float | None]:
    """Fit a linear model that minimizes the mean Huber loss, and return the fit and its loss.

    Takes damped Newton steps from the least-squares fit, with one aggregation per step. Outliers
    contribute nothing to the Hessian, so damping adds curvature for them. At full damping the step
    equals that of iteratively reweighted least squares (IRLS), which cannot increase the loss.
    """
    filled_df = materialize(fill_missing(df, task).select(*map(quoted, task.columns)))
    moments = compute_moments(filled_df, task.columns)
    fit = LinearFit.least_squares(moments)
    if not moments.count:
        return fit, None
    scaled_df = build_scaling_stage(fit.scaler).transform(filled_df)

    current = _HuberState.at(fit, scaled_df, task.label, threshold)
    damping = 0.1
    for _ in range(_HUBER_MAX_PASSES):
        if current.pull @ current.step(_HUBER_TOLERANCE) <= _HUBER_TOLERANCE * max(
            current.loss, 1e-12
        ):
            return current.fit, current.loss
        candidate_fit = LinearFit(
            fit.scaler, current.fit.coefficients + current.step(damping)
        )
        candidate = _HuberState.at(candidate_fit, scaled_df, task.label, threshold)
        if candidate.loss < current.loss:
            current, damping = candidate, damping / 4
        elif damping < 1:
            damping = min(1.0, damping * 8)
        else:
            return current.fit, current.loss
    raise RuntimeError(f"The robust fit did not settle in {_HUBER_MAX_PASSES} passes")


@dataclass(frozen=True, eq=False)
class _HuberState:
    """A fit's loss, negative gradient (`pull`), and curvature matrices for inliers and outliers."""

    fit: LinearFit
    loss: float
    pull: np.ndarray
    inliers: np.ndarray
    outliers: np.ndarray

    @classmethod
    def at(
        cls, fit: LinearFit, scaled_df: DataFrame, label: str, threshold: float
    ) -> _HuberState:
        inputs = ["1", *get_scaled_column_names(fit.scaler)]
        threshold_sql = number(threshold)
        products = [f"{a} * {b}" for a, b in combinations_with_replacement(inputs, 2)]

        def build_means_sql(weight: str, terms: list[str]) -> str:
            return f"array({', '.join(f'sum({weight} * {term}) / count(*)' for term in terms)})"

        def to_symmetric_matrix(upper_values: list[float]) -> np.ndarray:
            upper = np.zeros((len(inputs), len(inputs)))
            upper[np.triu_indices(len(inputs))] = upper_values
            return upper + np.triu(upper, 1).T

        loss, neg_gradient, inlier_terms, outlier_terms = (
            scaled_df.selectExpr(
                *inputs[1:], f"{quoted(label)} - ({fit.formula()}) AS residual"
            )
            .selectExpr(
                "*",
                f"greatest(-{threshold_sql}, least({threshold_sql}, residual)) AS clipped",
            )
            .selectExpr(
                "*", "IF(clipped = residual, 0D, clipped / residual) AS outlying"
            )
            .selectExpr(
                "avg(clipped * (residual - clipped / 2))",
                build_means_sql("clipped", inputs),
                build_means_sql("DOUBLE(clipped = residual)", products),
                build_means_sql("outlying", products),
            )
            .first()
        )
        return cls(
            fit,
            loss,
            np.array(neg_gradient),
            to_symmetric_matrix(inlier_terms),
            to_symmetric_matrix(outlier_terms),
        )

    def step(self, damping: float) -> np.ndarray:
        hessian = self.inliers + damping * self.outliers
        return np.where(
            np.diag(hessian) > 0, np.linalg.lstsq(hessian, self.pull, 1e-14)[0], 0
        )


def fit_room_regressions(windows_df: DataFrame) -> DataFrame:
    """Regress `occupancy` on `unique_devices` per room, returning the slope, intercept and RMSE.

    Only labelled windows are used. All three are null for rooms with a constant device count.
    """
    x, y = "unique_devices", "occupancy"
    slope = when(has_variation(x), try_divide(covar_pop(x, y), var_pop(x)))
    return (
        windows_df.filter("occupancy IS NOT NULL")
        .groupBy("room_id")
        .agg(
            count("*").alias("n_windows"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            sqrt(F.abs(var_pop(y) - slope * covar_pop(x, y))).alias("rmse"),
        )
    )
