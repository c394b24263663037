"""Model training and batch scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roomtally.ml.features import FEATURES, LABEL, PredictionTask
from roomtally.ml.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    get_feature_importances,
)
from roomtally.ml.holdout import Holdout
from roomtally.ml.model import Model
from roomtally.operators.windows import preview
from roomtally.sources.captures import (
    SOURCE_POSITION_COLUMNS,
    CsvFiles,
    Field,
    with_source_position,
    malformed,
    filter_well_formed,
)
from roomtally.sources.commits import publish_table
from roomtally.sources.workspace import materialize, scratch_scope, create_literal_df


@dataclass(frozen=True)
class TrainingResults:
    """Both trained models, their error metrics per split, and the forest's feature importances."""

    linear: Model
    forest: Model
    report: DataFrame
    importances: DataFrame


def read_numeric_csv(
    spark: SparkSession, path: str, columns: Sequence[str], id_column: str | None = None
) -> DataFrame:
    """Read numeric columns from a semicolon-delimited file with a header, or a folder of them.

    The result includes `SOURCE_POSITION_COLUMNS`. Raises `ValueError` if any columns are missing
    (listing all of them) or if a line is malformed.
    """
    csv_files = CsvFiles.at(spark, path)
    fields = {id_column: Field(id_column, "bigint")} if id_column else {}
    fields |= {name: Field(name, "double") for name in columns}
    if missing := csv_files.missing(list(fields)):
        raise ValueError(f"{path} lacks these columns: {', '.join(missing)}")
    parsed_df = materialize(csv_files.scan(fields))
    csv_files.lines.release()
    if malformed_row := malformed(parsed_df).first():
        raise ValueError(
            f"Line {malformed_row.line_no} of {malformed_row.file_name} is malformed"
        )
    return filter_well_formed(parsed_df)


def run_training_job(
    spark: SparkSession,
    training_file: str,
    model_folder: str,
    features: Sequence[str] = FEATURES,
    target: str = LABEL,
    id_column: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> TrainingResults:
    """Train and evaluate a linear model and a random forest on an 80/20 split; save the forest.

    Also shows the first five rows and the feature importances. The forest is saved with its scaler
    and replaces any previous model in the folder. Rows are keyed by their source position unless
    `id_column` names a unique integer column, which makes the split independent of row order.
    """
    task = PredictionTask(
        tuple(features), target, (id_column,) if id_column else SOURCE_POSITION_COLUMNS
    )
    with scratch_scope(spark):
        df = read_numeric_csv(spark, training_file, task.columns, id_column)
        preview(df, *task.key).drop(*SOURCE_POSITION_COLUMNS).show(truncate=False)

        holdout = Holdout(df, task, settings)
        if not holdout.train_size:
            raise ValueError(f"{training_file} has too few rows to train on")
        importances_df = get_feature_importances(spark, holdout.forest)
        importances_df.show(len(task.features), truncate=False)
        holdout.forest.save(spark, model_folder)
        metrics_df = holdout.report()
        report = create_literal_df(spark, metrics_df.collect(), metrics_df.schema)
        return TrainingResults(holdout.linear, holdout.forest, report, importances_df)


def run_scoring_job(df: DataFrame, model_folder: str, output_path: str) -> DataFrame:
    """Add the saved model's `estimate` column, publish the result as a table and read it back."""
    return publish_table(
        Model.load(df.sparkSession, model_folder).predict(df), output_path
    )


def score_file(
    spark: SparkSession,
    path: str,
    model_folder: str,
    output_path: str,
    id_column: str | None = None,
) -> DataFrame:
    """Score a semicolon-delimited file, or a folder of them. See `run_scoring_job`."""
    model = Model.load(spark, model_folder)
    with scratch_scope(spark):
        df = read_numeric_csv(spark, path, model.features, id_column)
        return publish_table(model.predict(with_source_position(df)), output_path)
