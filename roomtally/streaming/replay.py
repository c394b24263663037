"""Replay of historical tables through streaming jobs, for backfills or testing new settings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from roomtally.sources import files
from roomtally.sources.workspace import RECORD_CODEC, create_scratch_folder

NUM_DELIVERIES = 3
# Keep files small so that reading a delivery uses all cores even if a single task wrote it.
ROWS_PER_FILE = 100_000


def assign_delivery_number(
    df: DataFrame, order: Column, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Return a zero-based delivery number that range-partitions the rows by `order`.

    Equal values share a delivery. Each delivery gets roughly the same number of distinct values,
    and none is empty if there are enough distinct values.
    """
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    distinct_df = df.select(order.alias("value")).distinct()
    upper_bounds = (
        distinct_df.agg(
            percentile_approx("value", quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    data_type = distinct_df.schema["value"].dataType
    return sum(
        (
            (order > lit(bound).cast(data_type)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        lit(0),
    )


class Replay:
    """Expose a historical table as a file `stream`, released one delivery (chunk) at a time."""

    def __init__(
        self, df: DataFrame, order: str, num_deliveries: int = NUM_DELIVERIES
    ) -> None:
        self.spark = df.sparkSession
        self._held = create_scratch_folder(self.spark, "held")
        self._inbox = create_scratch_folder(self.spark, "inbox")
        delivery_col = assign_delivery_number(df, col(order), num_deliveries)
        delivery_rows = (
            df.select(delivery_col.alias("number")).dropna().distinct().collect()
        )
        self._waiting = sorted(delivery_number for (delivery_number,) in delivery_rows)
        # Filter once per delivery to avoid the full sort that a partitioned write requires.
        for delivery_number in self._waiting:
            writer = df.filter(delivery_col == delivery_number).write.option(
                "compression", RECORD_CODEC
            )
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                f"{self._held}/{delivery_number}"
            )
        reader = self.spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(files.literal(self._inbox))

    @property
    def finished(self) -> bool:
        """Whether every delivery has been released."""
        return not self._waiting

    def release(self) -> None:
        """Move the next pending delivery, if any, into the stream's source directory."""
        if self._waiting:
            delivery_number = self._waiting.pop(0)
            files.move(
                self.spark,
                f"{self._held}/{delivery_number}",
                f"{self._inbox}/{delivery_number}",
            )


def run_replays(start_query: Callable[[], StreamingQuery], *replays: Replay) -> None:
    """Advance the replays in lockstep, resuming the query from its checkpoint for each delivery."""
    while True:
        for replay in replays:
            replay.release()
        start_query().awaitTermination()
        if all(replay.finished for replay in replays):
            return
