"""Plans for occupancy model training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally.jobs.training import read_numeric_csv, run_scoring_job, run_training_job
from roomtally.ml import linear, window_models
from roomtally.ml.explanation import compute_shapley_values
from roomtally.ml.features import (
    FEATURES,
    OCCUPANCY_TASK,
    PredictionTask,
    fill_missing,
    select_inputs,
    standardize,
)
from roomtally.ml.forest import get_feature_importances
from roomtally.ml.holdout import Holdout
from roomtally.ml.model import Model
from roomtally.ml.room_forests import RoomForests
from roomtally.ml.split import random_split
from roomtally.ml.validation import DatedRows
from roomtally.operators import visits
from roomtally.operators.cleaning import READ_ORDER
from roomtally.operators.windows import ROOM_WINDOW_KEYS
from roomtally.plans.inputs import (
    CLEANING_SQL,
    FILLED_SQL,
    load_fingerprinted_records,
    room_windows,
    save_to_scratch,
    compute_training_moments,
    training_rows,
)
from roomtally.sources.captures import SOURCE_POSITION_COLUMNS
from roomtally.sources.commits import publish_table
from roomtally.sources.export import write_csv
from roomtally.sources.tables import read_table
from roomtally.sources.workspace import (
    materialize,
    create_scratch_folder,
    create_literal_df,
)


def _write_training_csv(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "training")
    write_csv(training_rows(spark, data_dir), folder)
    return folder


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each training row's five features and label as doubles, with null where missing."""
    return select_inputs(training_rows(spark, data_dir))


SELECT_FEATURES_SQL = """
SELECT row_id, n_devices::DOUBLE AS n_devices, if(isnan(rssi), NULL, rssi) AS rssi,
    ch_freq::DOUBLE AS ch_freq, idx::DOUBLE AS idx, seq_num::DOUBLE AS seq_num,
    if(isnan(occupancy), NULL, occupancy) AS occupancy
FROM training_rows
"""


def scan_training_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the features and labels through CSV using the training job's reader."""
    df = read_numeric_csv(
        spark, _write_training_csv(spark, data_dir), OCCUPANCY_TASK.columns, "row_id"
    )
    return df.drop(*SOURCE_POSITION_COLUMNS)


def impute_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature and label values with 0."""
    return fill_missing(select_features(spark, data_dir))


IMPUTE_ZERO_SQL = (
    f"{FILLED_SQL} SELECT row_id, {', '.join(OCCUPANCY_TASK.columns)} FROM filled"
)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the imputed features to zero mean and unit variance, keeping the imputed label."""
    return standardize(training_rows(spark, data_dir))


_Z_SCORE_SQL = "coalesce(({0} - avg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0), 0) AS {0}_z"
STANDARDIZE_FEATURES_SQL = f"""{FILLED_SQL}
SELECT row_id, {", ".join(map(_Z_SCORE_SQL.format, FEATURES))}, occupancy FROM filled
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to a reproducible, exact 80/20 random train/test split."""
    return random_split(
        training_rows(spark, data_dir).select("row_id", "room_id"), OCCUPANCY_TASK.key
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model on all training rows and return its scaled and unscaled coefficients."""
    return linear.coefficient_table(spark, compute_training_moments(spark, data_dir))


def robust_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression, which is robust to label outliers, and return its coefficients."""
    model, mean_loss = linear.fit_huber(training_rows(spark, data_dir))
    rows = [
        (term, value, mean_loss)
        for term, value in zip(model.terms, model.coefficients, strict=True)
    ]
    return create_literal_df(
        spark, rows, "term string, coefficient double, mean_loss double"
    )


def train_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job on a CSV export of the training rows and return its report."""
    csv_folder = _write_training_csv(spark, data_dir)
    model_folder = create_scratch_folder(spark, "model")
    return run_training_job(spark, csv_folder, model_folder, id_column="row_id").report


def train_from_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models from raw probes, with no training file, and evaluate on the latest days."""
    training_df = materialize(
        visits.training_rows(load_fingerprinted_records(spark, data_dir, sifted=True))
    )
    return DatedRows(
        training_df, PredictionTask(key=READ_ORDER), time="datetime"
    ).holdout_report()


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear and forest predictions for every train and test row."""
    scored = Holdout(training_rows(spark, data_dir)).predictions()
    return scored.select(
        "row_id", "split", "occupancy", "linear_estimate", "forest_estimate"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    return get_feature_importances(
        spark, Holdout(training_rows(spark, data_dir)).forest
    )


def score_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the forest, then publish its predictions for the `scoring_rows` table."""
    model_folder = save_to_scratch(
        spark, Holdout(training_rows(spark, data_dir)).forest
    )
    scoring_df = read_table(spark, data_dir, "scoring_rows")
    scored = run_scoring_job(
        scoring_df, model_folder, create_scratch_folder(spark, "estimates")
    )
    return scored.select("row_id", "room_id", "captured_at", "estimate")


def explain_saved_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley values for the saved forest, using the feature means as the baseline."""
    forest = Model.load(
        spark, save_to_scratch(spark, Holdout(training_rows(spark, data_dir)).forest)
    )
    moments = compute_training_moments(spark, data_dir)
    baseline = dict(zip(moments.columns, moments.mean, strict=True))
    return compute_shapley_values(
        read_table(spark, data_dir, "scoring_rows"),
        forest,
        baseline,
        OCCUPANCY_TASK.key,
    )


def train_room_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data, fit and save a forest per room, and score each row with its room's model."""
    imputed_df = fill_missing(training_rows(spark, data_dir)).drop("captured_at")
    split_df = materialize(random_split(imputed_df, OCCUPANCY_TASK.key, by=["room_id"]))
    forests = RoomForests.fit(split_df.filter("split = 'train'"))
    forests.save(create_scratch_folder(spark, "model"))
    return forests.predict(split_df).select(
        "row_id", "room_id", "split", "occupancy", "estimate"
    )


def per_room_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of occupancy on device count for each room."""
    return linear.fit_room_regressions(room_windows(spark, data_dir, sifted=True))


PER_ROOM_CALIBRATION_SQL = f"""{CLEANING_SQL}, fitted AS (
    SELECT *, min(unique_devices) OVER room < max(unique_devices) OVER room AS has_line,
        regr_slope(occupancy, unique_devices) OVER room AS b,
        regr_intercept(occupancy, unique_devices) OVER room AS a
    FROM room_windows WHERE occupancy IS NOT NULL WINDOW room AS (PARTITION BY room_id)
)
SELECT room_id, count(*) AS n_windows, max(b) FILTER (has_line) AS slope,
    max(a) FILTER (has_line) AS intercept,
    sqrt(avg(pow(occupancy - a - b * unique_devices, 2)) FILTER (has_line)) AS rmse
FROM fitted GROUP BY room_id
"""


def estimate_window_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest on labelled windows, then publish predictions for all windows."""
    windows = window_models.split_windows(room_windows(spark, data_dir))
    model = window_models.fit_occupancy_model(windows)
    save_to_scratch(spark, model)
    estimates = model.predict(windows).select(
        *ROOM_WINDOW_KEYS, "split", "occupancy", "estimate"
    )
    return publish_table(estimates, create_scratch_folder(spark, "estimates"))


def occupied_room_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the room is occupied in each room window."""
    windows = window_models.split_windows(room_windows(spark, data_dir))
    scored = window_models.with_occupancy_probability(windows)
    return scored.select(*ROOM_WINDOW_KEYS, "split", "occupied", "probability")


def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the occupancy of each labelled room window with a 30-minute horizon."""
    return window_models.forecast_occupancy(
        window_models.split_windows(room_windows(spark, data_dir))
    )
