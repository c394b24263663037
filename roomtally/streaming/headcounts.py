"""Streaming join of manual headcounts with the device activity that precedes them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from roomtally.functions.times import window_start
from roomtally.operators.headcounts import (
    COUNT_KEY,
    get_latest_valid_counts,
    with_trailing_activity,
)
from roomtally.operators.joins import lookup_join
from roomtally.operators.windows import INTERVAL, ROOM_WINDOW_KEYS, with_window
from roomtally.sources.spans import Spans
from roomtally.sources.workspace import materialize
from roomtally.streaming.probes import DerivedTableJob

_ENTRY_COLUMNS = (*COUNT_KEY, "count_id", "people", "entered_at")


def union_streams(probes_df: DataFrame, headcounts_df: DataFrame) -> DataFrame:
    """Union the probe and headcount streams so that each micro-batch has new rows from both.

    Rows from one stream are null in the other's columns, so the other's validation drops them.
    """
    return probes_df.unionByName(
        headcounts_df.select(*_ENTRY_COLUMNS), allowMissingColumns=True
    )


class HeadcountMatch(DerivedTableJob):
    """Incrementally join each valid headcount with the device activity of the preceding ten minutes.

    The input comes from `union_streams`. Either side may arrive first or arbitrarily late, and a
    correction replaces the original entry. Each batch recomputes only the headcounts in the
    windows it affects.
    """

    NAME, TIME_COLUMN = "pairs", "counted_at"
    SCHEMA = (
        "room_id bigint, counted_at timestamp_ntz, count_id bigint, people bigint, "
        "unique_devices bigint, total_requests bigint, entered_at timestamp_ntz"
    )

    def update(self, batch_id: str, batch_df: DataFrame) -> None:
        new_counts_df = materialize(batch_df.select(*_ENTRY_COLUMNS).dropna())
        # A probe record can contribute to headcounts in its own window and the next one.
        affected_windows_df = materialize(
            _get_adjacent_windows(self.store.added_by(batch_id), "datetime", [0, 1])
            .unionByName(_get_adjacent_windows(new_counts_df, "counted_at", [0]))
            .distinct()
        )
        time_ranges = Spans.of(affected_windows_df, "window_start", INTERVAL)
        window_start_col = window_start("counted_at", INTERVAL)
        existing_df = self.table.read(time_ranges).withColumn(
            "window_start", window_start_col
        )
        affected_counts_df = lookup_join(
            existing_df, affected_windows_df, ROOM_WINDOW_KEYS, "left_semi"
        ).select(*_ENTRY_COLUMNS)
        counts_df = materialize(
            get_latest_valid_counts(new_counts_df.unionByName(affected_counts_df))
        )

        records_df = with_window(
            self.store.records(time_ranges.widened(INTERVAL, timedelta(0)))
        )
        lookback_windows_df = _get_adjacent_windows(
            counts_df, "counted_at", [-1, 0]
        ).distinct()
        pairs_df = with_trailing_activity(
            counts_df,
            lookup_join(records_df, lookback_windows_df, ROOM_WINDOW_KEYS, "left_semi"),
        )
        self.table.upsert(batch_id, pairs_df, counts_df.select(*COUNT_KEY))

    def result(self) -> DataFrame:
        return self.table.read().drop("entered_at")


def _get_adjacent_windows(
    df: DataFrame, time_column: str, offsets: list[int]
) -> DataFrame:
    """Return the room windows at the given offsets, in intervals, from each row's window."""
    windows_df = df.select("room_id", window_start(time_column, INTERVAL).alias("own"))
    window_starts = array(*[col("own") + offset * INTERVAL for offset in offsets])
    return windows_df.select("room_id", explode(window_starts).alias("window_start"))
