"""Streaming jobs over raw probe requests.

Files can arrive days late and duplicates must be detected regardless of delay, so no watermark
could safely evict Spark's built-in streaming state. State is instead kept in a time-ordered
stored table, and each batch reads only the time ranges that its records cover.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from roomtally.functions.times import DAY, HOUR, time_literal
from roomtally.jobs.clean_store import RECORD_COLUMNS, CleanStore
from roomtally.jobs.window_store import (
    MEASURES_SCHEMA,
    WINDOW_SCHEMA,
    compute_window_metrics,
    recompute_affected_windows,
)
from roomtally.operators.cleaning import DEFAULT_RULES, CleaningRules
from roomtally.operators.joins import lookup_join
from roomtally.operators.sieve import BloomFilter
from roomtally.operators.visits import (
    VISIT_GAP,
    merge_partial_visits,
    build_partial_visits,
)
from roomtally.operators.windows import INTERVAL, with_window
from roomtally.sources.commits import read_published
from roomtally.sources.spans import Spans, to_micros
from roomtally.sources.stored_table import StoredTable
from roomtally.sources.workspace import RECORD_CODEC, materialize, mark_rereadable
from roomtally.streaming.job import StreamJob

WINDOW_CLOSE_DELAY = 3 * HOUR


class CleanProbes(StreamJob):
    """Clean, fingerprint and deduplicate incoming records, keeping the first to arrive."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        period: timedelta = DAY,
    ) -> None:
        super().__init__(spark, job_dir)
        self.store = CleanStore(spark, f"{job_dir}/records", rules, period)

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        self.store.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.store.records()


class DerivedTableJob(CleanProbes):
    """Base class for jobs that clean each batch and then update a derived table."""

    NAME: ClassVar[str]
    SCHEMA: ClassVar[str]
    TIME_COLUMN: ClassVar[str]
    START_COLUMN: ClassVar[str | None] = None

    def __init__(self, *args: Any, **settings: Any) -> None:
        super().__init__(*args, **settings)
        table_args = (
            self.SCHEMA,
            self.TIME_COLUMN,
            self.store.table.period,
            self.START_COLUMN,
        )
        self.table = StoredTable(self.spark, f"{self.folder}/{self.NAME}", *table_args)

    @abstractmethod
    def update(self, batch_id: str, batch_df: DataFrame) -> None:
        """Commit the batch to the derived table. Called after its cleaned records are stored."""

    def process(self, batch_id: str, batch_df: DataFrame) -> None:
        super().process(batch_id, batch_df)
        if not self.table.has_batch(batch_id):
            self.update(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class RoomFeatures(DerivedTableJob):
    """Maintain per-room window features, recomputing windows when late records arrive."""

    NAME, SCHEMA, TIME_COLUMN = "windows", WINDOW_SCHEMA, "window_start"

    def update(self, batch_id: str, batch_df: DataFrame) -> None:
        self.table.upsert(batch_id, *recompute_affected_windows(self.store, batch_id))


class LiveOccupancy(DerivedTableJob):
    """Estimate occupancy per room and window from a published table of per-room linear fits."""

    NAME, TIME_COLUMN = "estimates", "window_start"
    SCHEMA = "room_id bigint, window_start timestamp_ntz, unique_devices bigint, estimate double"

    def __init__(self, *args: Any, calibration_folder: str, **settings: Any) -> None:
        super().__init__(*args, **settings)
        calibration_df = read_published(self.spark, calibration_folder)
        self.lines = materialize(calibration_df.select("room_id", "slope", "intercept"))

    def update(self, batch_id: str, batch_df: DataFrame) -> None:
        windows_df, affected_keys_df = recompute_affected_windows(self.store, batch_id)
        prediction = expr("intercept + slope * unique_devices")
        estimates_df = lookup_join(windows_df, self.lines, ["room_id"]).withColumn(
            "estimate", when(prediction < 0, 0.0).otherwise(prediction)
        )
        self.table.upsert(
            batch_id, estimates_df.select(*self.table.schema.names), affected_keys_df
        )

    def result(self) -> DataFrame:
        """Return the estimates, with `is_latest` flagging each room's most recent window."""
        estimates_df = self.table.read()
        latest_windows_df = estimates_df.groupBy("room_id").agg(
            F.max("window_start").alias("newest")
        )
        joined_df = lookup_join(estimates_df, latest_windows_df, ["room_id"])
        return joined_df.withColumn("is_latest", expr("window_start = newest")).drop(
            "newest"
        )


class ClosedWindows(DerivedTableJob):
    """Publish each labelled window once, after a fixed grace period following its end.

    Time advances with the maximum `arrived_at` of the cleaned records. Records that arrive after
    their window has closed are excluded from all aggregates and written to the `late` table.
    """

    NAME, TIME_COLUMN = "windows", "datetime"
    SCHEMA = f"datetime timestamp_ntz, {MEASURES_SCHEMA}"

    def __init__(
        self, *args: Any, grace_period: timedelta = WINDOW_CLOSE_DELAY, **settings: Any
    ) -> None:
        super().__init__(*args, **settings)
        self.open_for = INTERVAL + grace_period
        late_schema = ", ".join(map(" ".join, RECORD_COLUMNS.items()))
        self.late = StoredTable(self.spark, f"{self.folder}/late", late_schema)

    def update(self, batch_id: str, batch_df: DataFrame) -> None:
        new_records_df = with_window(self.store.added_by(batch_id))
        self.late.append(
            batch_id, mark_rereadable(new_records_df.filter(~self._in_time()))
        )
        max_arrived_at = new_records_df.agg(F.max("arrived_at")).first()[0]
        self._publish(
            batch_id, max_arrived_at - self.open_for if max_arrived_at else datetime.min
        )

    def finish(self) -> None:
        """Flush the windows that are still open. Call this after the stream has ended."""
        if max_event_time := self.store.table.newest_time:
            self._publish(f"finish-{max_event_time.isoformat()}", max_event_time)

    @property
    def _closed_through(self) -> datetime:
        """The current watermark: windows starting at or before this time are final."""
        return datetime.fromisoformat(
            self.table.notes.get("closed_through", str(datetime.min))
        )

    def _in_time(self) -> Column:
        window_start_col = col("window_start")
        arrived_before_close = col("arrived_at") <= window_start_col + self.open_for
        return arrived_before_close & (
            window_start_col > time_literal(self._closed_through)
        )

    def _publish(self, batch_id: str, watermark: datetime) -> None:
        previous_watermark = self._closed_through
        time_ranges = Spans(
            [(to_micros(previous_watermark), to_micros(watermark))]
        ).widened(timedelta(0), INTERVAL)
        records_df = with_window(self.store.records(time_ranges))
        finalized_df = records_df.filter(
            self._in_time() & (col("window_start") <= time_literal(watermark))
        )
        windows_df = compute_window_metrics(finalized_df, ["window_start"]).filter(
            "occupancy IS NOT NULL"
        )
        labelled_df = windows_df.withColumnRenamed("window_start", "datetime")
        self.table.append(
            batch_id,
            labelled_df,
            closed_through=max(previous_watermark, watermark).isoformat(),
        )


class DeviceVisits(DerivedTableJob):
    """Incrementally sessionize records into visits. Late records can start, extend or merge visits."""

    NAME, START_COLUMN, TIME_COLUMN = "visits", "visit_start", "visit_end"
    SCHEMA = (
        "room_id bigint, src string, visit_start timestamp_ntz, visit_end timestamp_ntz, "
        "dwell_seconds double, requests bigint, max_rssi double"
    )

    def update(self, batch_id: str, batch_df: DataFrame) -> None:
        new_records_df = self.store.added_by(batch_id).filter("src IS NOT NULL")
        affected_visits_df = materialize(self._within_reach(new_records_df))
        visits_df = merge_partial_visits(
            build_partial_visits(new_records_df).unionByName(
                affected_visits_df.drop("dwell_seconds")
            )
        )
        stale_keys_df = affected_visits_df.select("src", "room_id", "visit_end")
        self.table.upsert(batch_id, materialize(visits_df, RECORD_CODEC), stale_keys_df)

    def _within_reach(self, new_records_df: DataFrame) -> DataFrame:
        """Return the stored visits that the new records may extend or merge."""
        if self.table.newest_time is None:
            return self.table.read()
        join_keys = ["src", "room_id"]
        time_ranges = Spans.of(new_records_df, "datetime", VISIT_GAP).widened(
            VISIT_GAP, VISIT_GAP
        )
        existing_df = self.table.read(time_ranges)
        # Before the join, filter out devices that have no stored visit in these time ranges.
        candidates_df, _ = BloomFilter(existing_df, join_keys).split(new_records_df)
        time_bounds_df = candidates_df.groupBy(*join_keys).agg(
            (F.min("datetime") - VISIT_GAP).alias("earliest"),
            (F.max("datetime") + VISIT_GAP).alias("latest"),
        )
        overlap_condition = "visit_end >= earliest AND visit_start <= latest"
        return lookup_join(
            existing_df, time_bounds_df, join_keys, "left_semi", overlap_condition
        )
