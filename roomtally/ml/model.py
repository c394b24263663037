"""A fitted model pipeline, including its imputation and scaling."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtally.functions.columns import quoted, require_columns
from roomtally.ml.features import Scaler
from roomtally.sources import files
from roomtally.sources.commits import get_current_version_path, new_version

# Output column of a model's final pipeline stage.
PREDICTION_COLUMN = "_prediction"


def get_scaled_column_names(scaler: Scaler) -> list[str]:
    """Return the names of the output columns of `build_scaling_stage`."""
    return [f"_scaled_{index}" for index in range(len(scaler.features))]


def build_scaling_stage(scaler: Scaler, data_type: str = "DOUBLE") -> Transformer:
    """Build a stage that imputes and scales the features using the scaler's fitted statistics."""
    pairs = zip(scaler.expressions(), get_scaled_column_names(scaler), strict=True)
    columns_sql = ", ".join(
        f"CAST({expression} AS {data_type}) AS {name}" for expression, name in pairs
    )
    return SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")


def build_formula_stage(expression: str) -> Transformer:
    """Build a final stage that computes the prediction from a SQL expression."""
    return SQLTransformer(
        statement=f"SELECT *, {expression} AS {PREDICTION_COLUMN} FROM __THIS__"
    )


@dataclass(frozen=True)
class Model:
    """A pipeline of built-in Spark ML stages that predicts from raw feature columns."""

    features: tuple[str, ...]
    pipeline: PipelineModel

    @classmethod
    def untrained(cls, features: Sequence[str]) -> Model:
        """Return a model that always predicts null, for use when the training set is empty."""
        return cls(
            tuple(features),
            PipelineModel([build_formula_stage("CAST(NULL AS DOUBLE)")]),
        )

    def predict(self, df: DataFrame, output_column: str = "estimate") -> DataFrame:
        """Add predictions to a batch or streaming DataFrame. Requires the features but not the label."""
        require_columns(df, self.features)
        scored_df = self.pipeline.transform(df)
        return scored_df.select(
            *map(quoted, df.columns), col(PREDICTION_COLUMN).alias(output_column)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the current version in `folder`, superseding any previous one."""
        with new_version(spark, folder) as version_path:
            self.pipeline.save(f"{version_path}/pipeline")
            files.create_text_atomically(
                spark, f"{version_path}/features.json", json.dumps(self.features)
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Model:
        """Load the most recently saved model from `folder`."""
        version_path = get_current_version_path(spark, folder)
        features = json.loads(files.read_text(spark, f"{version_path}/features.json"))
        return cls(tuple(features), PipelineModel.load(f"{version_path}/pipeline"))
