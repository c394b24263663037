"""Holdout evaluation: train a linear model and a random forest, and score them on every split."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lead,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

from roomtally.functions.columns import quoted, require_columns
from roomtally.functions.stats import error_metrics, rmse
from roomtally.ml.features import OCCUPANCY_TASK, Scaler, PredictionTask, fill_missing
from roomtally.ml.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, fit_forest
from roomtally.ml.linear import fit_linear
from roomtally.ml.model import Model
from roomtally.ml.moments import Moments, moments_agg
from roomtally.ml.split import random_split

_SHUFFLE_GROUP_ROWS = 2_000


class Holdout:
    """An imputed dataset with a `split` column, plus lazily fitted linear and forest models.

    Uses a random 80/20 split unless the input already has a `split` column, in which case every
    value other than `train` is held out. A random split can give optimistic metrics because of
    leakage between neighbouring records.
    """

    def __init__(
        self,
        df: DataFrame,
        task: PredictionTask = OCCUPANCY_TASK,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> None:
        require_columns(df, [*task.columns, *task.key])
        self.task, self.settings = task, settings
        filled_df = fill_missing(df, task)
        has_split = "split" in df.columns
        self.rows = (
            filled_df
            if has_split
            else random_split(filled_df, task.key, seed=settings.seed)
        )
        self._is_train = col("split").eqNullSafe("train")
        self._label = col(quoted(task.label))

    @cached_property
    def _moments(self) -> dict[bool, Moments]:
        columns = self.task.columns
        summaries = (
            self.rows.groupBy(self._is_train).agg(moments_agg(columns)).collect()
        )
        defaults = dict.fromkeys((True, False), Moments.empty(columns))
        return defaults | {
            is_train: Moments.parse(columns, summary) for is_train, summary in summaries
        }

    @property
    def train_size(self) -> int:
        """The number of training rows."""
        return self._moments[True].count

    @cached_property
    def linear(self) -> Model:
        """The ordinary least squares model, with an intercept."""
        return fit_linear(self._moments[True])

    @cached_property
    def forest(self) -> Model:
        """The random forest, with a scaler fitted on all rows."""
        scaler = Scaler.of(
            self._moments[True] + self._moments[False], self.task.features
        )
        train_df = self.rows.filter(self._is_train)
        return fit_forest(train_df, self.task, self.settings, scaler, self.train_size)

    def predictions(self) -> DataFrame:
        """Return all rows with `linear_estimate` and `forest_estimate` columns added."""
        scored_df = self.linear.predict(self.rows, "linear_estimate")
        return self.forest.predict(scored_df, "forest_estimate")

    def report(self) -> DataFrame:
        """Return `n_rows`, `mae`, `rmse` and `r2` for each model and split."""
        unpivot_sql = "stack(2, 'linear', linear_estimate, 'forest', forest_estimate) AS (model, estimate)"
        return evaluate_predictions(
            self.predictions().selectExpr("*", unpivot_sql), self.task, "model", "split"
        )

    def shuffled_importances(self) -> DataFrame:
        """Compute permutation importance: the forest's holdout RMSE increase per permuted feature.

        Rows are hashed into groups and ordered randomly, and each takes the next row's value, wrapping
        around at the end of its group. This gives an exact permutation with a single shuffle.
        """
        features, label = self.task.features, self._label
        num_groups = max(1, math.ceil(self._moments[False].count / _SHUFFLE_GROUP_ROWS))
        row_hash = xxhash64(lit("permutation"), lit(self.settings.seed), *self.task.key)
        window = Window.partitionBy(pmod(row_hash, num_groups)).orderBy(
            row_hash, *self.task.key
        )
        values = array(*map(quoted, features))
        next_values = coalesce(lead(values).over(window), first(values).over(window))
        # Trial -1 is the unpermuted baseline; trial n takes feature n from the next row (`_donor`).
        permuted_columns = {
            name: expr(f"IF(_trial = {index}, _donor[{index}], {quoted(name)})")
            for index, name in enumerate(features)
        }
        trials_df = (
            self.rows.filter(~self._is_train)
            .withColumn("_donor", next_values)
            .withColumn("_trial", explode(sequence(lit(-1), lit(len(features) - 1))))
            .withColumns(permuted_columns)
        )

        def trial_rmse(trial: int) -> Column:
            return rmse(label, expr(f"IF(_trial = {trial}, estimate, NULL)"))

        rmse_by_trial = array(*map(trial_rmse, range(len(features))))
        rmse_by_feature = map_from_arrays(lit(list(features)), rmse_by_trial)
        return (
            self.forest.predict(trials_df)
            .agg(
                expr("count_if(_trial = -1) AS test_rows"),
                trial_rmse(-1).alias("base_rmse"),
                rmse_by_feature.alias("errors"),
            )
            .select("*", explode("errors").alias("feature", "shuffled_rmse"))
            .selectExpr(
                *("feature", "test_rows", "base_rmse", "shuffled_rmse"),
                "shuffled_rmse - base_rmse AS increase",
            )
        )


def evaluate_predictions(
    df: DataFrame, task: PredictionTask, *group_by: str, estimate: str = "estimate"
) -> DataFrame:
    """Compute `n_rows`, `mae`, `rmse` and `r2` of the `estimate` column against the label, per group."""
    metrics = error_metrics(col(quoted(task.label)), col(estimate))
    return df.groupBy(*group_by).agg(count("*").alias("n_rows"), *metrics)
