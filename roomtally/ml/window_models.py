"""Occupancy models that train on labelled room windows and can score any window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, hour, minute, weekday

from roomtally.functions.times import MINUTE
from roomtally.ml.features import PredictionTask, fill_missing
from roomtally.ml.forest import DEFAULT_FOREST_SETTINGS, ForestSettings, fit_forest
from roomtally.ml.model import Model
from roomtally.ml.split import date_split, select_test_days
from roomtally.operators.usage import with_lag_features
from roomtally.operators.windows import ROOM_WINDOW_KEYS, collect_distinct_dates
from roomtally.sources.workspace import materialize

WINDOW_FEATURES = ("unique_devices", "total_requests", "avg_rssi", "std_rssi")
FORECAST_FEATURES = (
    *WINDOW_FEATURES,
    *(
        "devices_10m_ago",
        "trailing_hour_mean",
        "usual_devices",
        "minute_of_day",
        "weekday",
    ),
)


def split_windows(windows: DataFrame) -> DataFrame:
    """Add `split`: `unlabelled`, `test` for the latest 20% of labelled dates, or `train`."""
    materialized_df = materialize(windows)
    test_days = select_test_days(
        collect_distinct_dates(
            materialized_df.filter("occupancy IS NOT NULL"), "window_start"
        )
    )
    split = expr("nvl2(occupancy, split, 'unlabelled')")
    return date_split(materialized_df, "window_start", test_days).withColumn(
        "split", split
    )


def fit_occupancy_model(
    windows: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> Model:
    """Fit a random forest on the `train` split to predict occupancy from window features."""
    return _fit_on_train_split(
        windows,
        PredictionTask(WINDOW_FEATURES, "occupancy", ROOM_WINDOW_KEYS),
        settings,
    )


def with_occupancy_probability(
    windows: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Add `occupied` (null if unlabelled) and its predicted `probability` to split windows.

    A squared-error forest on a binary label minimizes the Brier score, so its predictions can be
    used directly as probabilities.
    """
    with_label_df = windows.withColumn("occupied", col("occupancy") > 0)
    model = _fit_on_train_split(
        with_label_df,
        PredictionTask(WINDOW_FEATURES, "occupied", ROOM_WINDOW_KEYS),
        settings,
    )
    return model.predict(with_label_df, "probability")


def forecast_occupancy(
    windows: DataFrame,
    horizon: timedelta = 30 * MINUTE,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Return a `forecast` for each labelled split window, based on the window `horizon` earlier.

    Windows with no such earlier window are dropped. The features are the time and the sniffer data
    available at the forecast origin. Labels are never used as features, since rooms in production
    have none.
    """
    expanding_window = Window.partitionBy("room_id").orderBy("window_start")
    features_df = (
        with_lag_features(windows.select(*ROOM_WINDOW_KEYS, *WINDOW_FEATURES))
        .withColumn("usual_devices", avg("unique_devices").over(expanding_window))
        .withColumn("window_start", col("window_start") + horizon)
        .withColumn("minute_of_day", hour("window_start") * 60 + minute("window_start"))
        .withColumn("weekday", weekday("window_start"))
    )
    targets_df = windows.filter("occupancy IS NOT NULL").select(
        *ROOM_WINDOW_KEYS, "split", "occupancy"
    )
    dataset = materialize(targets_df.join(features_df, list(ROOM_WINDOW_KEYS)))
    model = _fit_on_train_split(
        dataset,
        PredictionTask(FORECAST_FEATURES, "occupancy", ROOM_WINDOW_KEYS),
        settings,
    )
    forecast = expr("IF(estimate < 0, 0D, estimate) AS forecast")
    return model.predict(dataset).select(*targets_df.columns, forecast)


def _fit_on_train_split(
    windows: DataFrame, task: PredictionTask, settings: ForestSettings
) -> Model:
    return fit_forest(
        fill_missing(windows.filter("split = 'train'"), task), task, settings
    )
