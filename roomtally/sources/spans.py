"""Time intervals covered by a batch, used to prune reads of a stored table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from roomtally.functions.times import MICROSECOND, MINUTE, epoch_micros, time_literal

SLOT = 10 * MINUTE
# Above this many intervals, the closest are merged to keep the filter predicate small.
MAX_STRETCHES = 32

_EPOCH = datetime(1970, 1, 1)


def to_micros(time: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (time - _EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a datetime, clamped to the years 1 to 9999."""
    return (
        _EPOCH
        + min(max(micros, to_micros(datetime.min)), to_micros(datetime.max))
        * MICROSECOND
    )


class Spans:
    """Disjoint intervals covering at least the input, with inclusive epoch-microsecond bounds."""

    def __init__(self, intervals: Iterable[tuple[int, int]]) -> None:
        merged: list[list[int]] = []
        for first, last in sorted(intervals):
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], last)
            elif first <= last:
                merged.append([first, last])
        indexes_by_gap_desc = sorted(
            range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
        )
        boundaries = (
            [0, *sorted(indexes_by_gap_desc[: MAX_STRETCHES - 1]), len(merged)]
            if merged
            else []
        )
        self.stretches = [
            (merged[start][0], merged[end - 1][1])
            for start, end in pairwise(boundaries)
        ]

    @classmethod
    def of(cls, df: DataFrame, time_column: str, slot: timedelta = SLOT) -> Spans:
        """Build spans from the fixed-size time buckets that the rows fall into.

        Only distinct buckets are collected, so the result stays small regardless of row count.
        """
        micros = col("micros")
        slot_micros = slot // MICROSECOND
        times_df = df.select(epoch_micros(col(time_column)).alias("micros")).dropna()
        slot_starts = (
            times_df.select(micros - pmod(micros, slot_micros)).distinct().collect()
        )
        return cls((start, start + slot_micros - 1) for (start,) in slot_starts)

    def widened(self, before: timedelta, after: timedelta) -> Spans:
        """Return new spans with each interval padded by `before` and `after`."""
        before_micros = before // MICROSECOND
        after_micros = after // MICROSECOND
        return Spans(
            (first - before_micros, last + after_micros)
            for first, last in self.stretches
        )

    def overlap(self, first: int, last: int) -> bool:
        """Return whether any interval overlaps the inclusive range `[first, last]`."""
        return any(start <= last and first <= end for start, end in self.stretches)

    def overlapping(self, first: Column, last: Column) -> Column:
        """Build an `overlap` predicate on timestamp columns that supports Parquet pushdown."""
        condition = lit(False)
        for interval in self.stretches:
            start, end = (time_literal(from_micros(micros)) for micros in interval)
            condition |= (last >= start) & (first <= end)
        return condition
