"""Feature diagnostics and model error analysis."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    isnan,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from roomtally.functions.columns import quoted, require_columns
from roomtally.functions.stats import mae, rmse
from roomtally.ml.features import FEATURES, OCCUPANCY_TASK, PredictionTask, fill_missing
from roomtally.ml.model import Model
from roomtally.ml.moments import Moments, compute_moments
from roomtally.operators.joins import lookup_join
from roomtally.operators.ordered import with_running_totals, compute_value_ranks
from roomtally.sources.workspace import materialize, create_literal_df


def residuals_by_label(
    df: DataFrame, model: Model, task: PredictionTask = OCCUPANCY_TASK
) -> DataFrame:
    """Compute error metrics per integer occupancy, separating imputed labels from true zeros."""
    label = col(quoted(task.label))
    estimate = col("estimate")
    flagged_df = df.withColumn("label_missing", label.isNull() | isnan(label))
    return (
        model.predict(fill_missing(flagged_df, task))
        .groupBy("label_missing", floor(label).alias("people"))
        .agg(
            count("*").alias("n_rows"),
            avg(estimate).alias("avg_estimate"),
            mae(label, estimate).alias("mae"),
            rmse(label, estimate).alias("rmse"),
        )
    )


def compute_correlations(
    df: DataFrame, task: PredictionTask = OCCUPANCY_TASK
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the imputed features and label.

    Ranks are exact, and ties get their average rank. They are computed on the distinct values and
    joined back, which avoids sorting the full dataset.
    """
    columns = task.columns
    indexed_df = fill_missing(df, task).withColumn(
        "_row", monotonically_increasing_id()
    )
    filled_df = materialize(indexed_df.select("_row", *map(quoted, columns)))
    long_df = _cells(filled_df, columns, "_row")
    value_ranks_df = compute_value_ranks(long_df, ["column_no"], "value").selectExpr(
        "column_no", "value", "running_count - (count - 1) / 2 AS rank"
    )
    rank_aggs = [
        expr(f"max(IF(column_no = {index}, rank, NULL))").alias(name)
        for index, name in enumerate(columns)
    ]
    ranked_df = (
        lookup_join(long_df, value_ranks_df, ["column_no", "value"])
        .groupBy("_row")
        .agg(*rank_aggs)
    )

    value_moments = compute_moments(filled_df, columns)
    rank_moments = compute_moments(ranked_df, columns)
    correlations = [
        (
            *pair,
            _pearson_correlation(value_moments.select(pair)),
            _pearson_correlation(rank_moments.select(pair)),
        )
        for pair in combinations(columns, 2)
    ]
    schema = "column_a string, column_b string, pearson double, spearman double"
    return create_literal_df(df.sparkSession, correlations, schema)


def compute_feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare each feature's missing rate, mean and distribution between training and new data.

    `ks_distance` is the exact Kolmogorov-Smirnov distance over the non-missing values.
    """
    for df in (train_df, new_df):
        require_columns(df, features)
    datasets = {"train": train_df, "new": new_df}
    train_long_df, new_long_df = (
        _cells(df, features).withColumn(name, lit(1)) for name, df in datasets.items()
    )
    counts_df = materialize(
        train_long_df.unionByName(new_long_df, allowMissingColumns=True)
        .groupBy("column_no", "value")
        .agg(*[count(name).alias(name) for name in datasets])
    )
    missing_rate_sql = "try_divide(sum(nvl2(value, 0, {0})), sum({0})) AS {0}_missing"
    mean_sql = (
        "try_divide(sum(nullif({0}, 0) * value), sum(nvl2(value, {0}, 0))) AS {0}_mean"
    )
    stats_df = counts_df.groupBy("column_no").agg(
        *[
            expr(template.format(name))
            for template in (missing_rate_sql, mean_sql)
            for name in datasets
        ]
    )
    cdf_diff_sql = "abs(try_divide(running_train, total_train) - try_divide(running_new, total_new))"
    distances_df = (
        with_running_totals(
            counts_df.filter("value IS NOT NULL"),
            ["column_no"],
            "value",
            list(datasets),
        )
        .groupBy("column_no")
        .agg(expr(f"max({cdf_diff_sql}) AS ks_distance"))
    )
    names_df = create_literal_df(
        train_df.sparkSession, enumerate(features), "column_no int, feature string"
    )
    drift_df = stats_df.join(distances_df, "column_no", "left")
    return names_df.join(drift_df, "column_no", "left").drop("column_no")


def _cells(df: DataFrame, columns: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot `columns` to rows of `id_columns`, `column_no` and `value`, converting NaN to null."""
    values = [expr(f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)") for name in columns]
    return df.select(
        *id_columns, posexplode(array(*values)).alias("column_no", "value")
    )


def _pearson_correlation(moments: Moments) -> float | None:
    denominator = np.sqrt(np.diag(moments.scatter)).prod()
    return (
        float(np.clip(moments.scatter[0, 1] / denominator, -1, 1))
        if denominator
        else None
    )
