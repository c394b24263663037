"""Base class and trigger configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomtally.sources.workspace import bounded_tasks, scratch_scope


def configure_trigger(
    writer: DataStreamWriter, job_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Checkpoint under `job_dir` and trigger at the interval, or use `availableNow` if it is unset."""
    writer = writer.option("checkpointLocation", f"{job_dir}/progress")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that incrementally update stored tables in a directory.

    On restart, Spark retries the unfinished micro-batch with the same ID, and each table skips
    batches it has already committed. Together these give exactly-once semantics. The checkpoint
    and tables share a directory because neither is valid without the other.
    """

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark, self.folder = spark, job_dir

    @abstractmethod
    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        """Process one micro-batch. Must be idempotent under both full and partial retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, at an interval such as `1 minute` or else on available data."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope(self.spark), bounded_tasks(self.spark):
                self.process(f"batch-{batch_number}", batch_df)

        # A streaming query clones the session at startup and plans its batches in that clone.
        with bounded_tasks(stream_df.sparkSession):
            return configure_trigger(
                stream_df.writeStream.foreachBatch(process_batch),
                self.folder,
                trigger_interval,
            ).start()
