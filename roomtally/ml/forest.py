"""Reproducible random forest regression with Spark ML."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtally.functions.columns import quoted
from roomtally.ml.features import Scaler, PredictionTask
from roomtally.ml.model import (
    PREDICTION_COLUMN,
    Model,
    get_scaled_column_names,
    build_scaling_stage,
)
from roomtally.ml.moments import compute_moments
from roomtally.ml.split import SEED
from roomtally.sources.workspace import create_literal_df

# After the first TASK_STEP tasks, another TASK_STEP are added whenever tasks would exceed LARGEST_TASK rows.
TASK_STEP, LARGEST_TASK = 12, 500_000


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bootstrapped squared-error trees that consider all features at each split.

    Each additional level costs a pass over the data and doubles the histogram size. Every task
    shuffles a full set of histograms, so `rows_per_task` applies only while the task count is low.
    """

    trees: int = 100
    max_depth: int = 6
    max_bins: int = 64
    seed: int = SEED
    rows_per_task: int = 16_384

    def tasks(self, num_rows: int) -> int:
        """Return the number of Spark tasks to use for training on `num_rows` rows."""
        num_steps = math.ceil(num_rows / (TASK_STEP * LARGEST_TASK))
        return min(math.ceil(num_rows / self.rows_per_task), num_steps * TASK_STEP)


DEFAULT_FOREST_SETTINGS = ForestSettings()


def fit_forest(
    train_df: DataFrame,
    task: PredictionTask,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    scaler: Scaler | None = None,
    num_rows: int | None = None,
) -> Model:
    """Fit a random forest on imputed data, also fitting a scaler unless one is given.

    Passing both `scaler` and `num_rows` avoids an extra pass over the data.
    Floating-point sums depend on Spark's aggregation order, and the rounding differences could
    change a split. The features and scaler statistics are therefore cast to single precision.
    """
    if scaler is None or num_rows is None:
        moments = compute_moments(train_df, task.columns)
        scaler = scaler or Scaler.of(moments, task.features)
        num_rows = moments.count
    if not num_rows:
        return Model.untrained(task.features)
    means, stddevs = np.float32([scaler.means, scaler.deviations]).tolist()
    scaling_stage = build_scaling_stage(
        Scaler(task.features, tuple(means), tuple(stddevs)), "FLOAT"
    )
    assembler = VectorAssembler(
        inputCols=get_scaled_column_names(scaler), outputCol="_features"
    )

    # Spark draws bootstrap samples per partition, so partitioning must depend only on the data, not
    # on its source or the cluster. Sorting also improves cache locality, as adjacent rows branch alike.
    partitioned_df = (
        scaling_stage.transform(train_df)
        .select(
            *task.key,
            *get_scaled_column_names(scaler),
            col(quoted(task.label)).alias("_label"),
        )
        .repartition(settings.tasks(num_rows), *task.key)
        .sortWithinPartitions(*get_scaled_column_names(scaler), *task.key)
    )
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol="_label",
        predictionCol=PREDICTION_COLUMN,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        seed=settings.seed,
    ).fit(assembler.transform(partitioned_df))
    return Model(task.features, PipelineModel([scaling_stage, assembler, forest]))


def get_feature_importances(spark: SparkSession, model: Model) -> DataFrame:
    """Return each feature's share of the squared-error reduction, averaged over all trees."""
    last_stage = model.pipeline.stages[-1]
    is_trained = isinstance(last_stage, RandomForestRegressionModel)
    importances = (
        last_stage.featureImportances.toArray()
        if is_trained
        else [0.0] * len(model.features)
    )
    rows = [
        (name, index + 1, importances[index])
        for index, name in enumerate(model.features)
    ]
    return create_literal_df(
        spark, rows, "feature string, feature_no int, importance double"
    )
