"""Streaming inference with saved models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomtally.ml.model import Model
from roomtally.sources import files
from roomtally.streaming.job import configure_trigger


class ScoreRows:
    """Append rows to a table with one prediction column per model, given as `{column: model path}`.

    Models are loaded once, so saving new versions does not affect a running query. Spark's file
    sink logs the files of each batch, which gives exactly-once output across restarts.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, model_paths: Mapping[str, str]
    ) -> None:
        self.spark, self.folder = spark, job_dir
        self.models = {
            column: Model.load(spark, path) for column, path in model_paths.items()
        }

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, at an interval such as `1 minute` or else on available data."""
        writer = self._scored(stream_df).writeStream.format("parquet")
        return configure_trigger(writer, self.folder, trigger_interval).start(
            f"{self.folder}/estimates"
        )

    def result(self, template_df: DataFrame) -> DataFrame:
        """Return the rows scored so far. `template_df` supplies the input stream's schema."""
        reader = self.spark.read.schema(self._scored(template_df).schema)
        return reader.parquet(files.literal(f"{self.folder}/estimates"))

    def _scored(self, df: DataFrame) -> DataFrame:
        for column, model in self.models.items():
            df = model.predict(df, column)
        return df
