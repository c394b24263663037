"""Device counts, signal statistics and labels per time window.

Distinct counts are aggregated in two stages, first by window and value and then by window, so a
high-traffic room or window does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    stddev_samp,
    to_date,
    when,
)

from roomtally.functions.columns import require_columns
from roomtally.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    parse_duration,
    time_literal,
    window_start,
)
from roomtally.sources.workspace import materialize

INTERVAL = 10 * MINUTE
ROOM_WINDOW_KEYS = ("room_id", "window_start")
PREVIEW_ROWS = 5

_MEASURED_COLUMNS = ("datetime", "fingerprint", "rssi", "occupancy")


def window_aggregates() -> list[Column]:
    """Return the five aggregate expressions for a window of fingerprinted records."""
    return [
        count_distinct("fingerprint").alias("unique_devices"),
        count("*").alias("total_requests"),
        avg("rssi").alias("avg_rssi"),
        stddev_samp("rssi").alias("std_rssi"),
        avg("occupancy").alias("occupancy"),
    ]


def with_window(records: DataFrame, interval: str | timedelta = INTERVAL) -> DataFrame:
    """Add `window_start` for tumbling windows aligned to midnight of the earliest record's date.

    Finding that origin takes an extra pass, which is skipped if the interval divides a day evenly.
    """
    length = parse_duration(interval)
    if not DAY % length:
        return records.withColumn("window_start", window_start("datetime", length))
    start = window_start("datetime", length, origin=_get_first_midnight(records))
    return records.withColumn("window_start", start)


def window_features(
    records: DataFrame, interval: str | timedelta = INTERVAL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the features of every non-empty window, labelled or not."""
    require_columns(records, _MEASURED_COLUMNS)
    return (
        with_window(records, interval)
        .groupBy(*by, "window_start")
        .agg(*window_aggregates())
    )


def labelled_windows(
    records: DataFrame, interval: str | timedelta = INTERVAL
) -> DataFrame:
    """Compute the features of labelled windows, with the window start as `datetime`."""
    windows = window_features(records, interval).filter("occupancy IS NOT NULL")
    return windows.withColumnRenamed("window_start", "datetime")


def labelled_windows_by_interval(
    records: DataFrame, interval_minutes: Sequence[int]
) -> DataFrame:
    """Compute `labelled_windows` for several `interval_minutes` at close to the cost of one.

    A device is counted at its first minute in a window, i.e. the one whose previous occurrence
    precedes the window start. Gaps between occurrences are computed once for all intervals.
    """
    projected_df = materialize(records.select(*_MEASURED_COLUMNS))
    origin = time_literal(_get_first_midnight(projected_df))
    minute_df = projected_df.withColumn(
        "minute", floor((col("datetime") - origin).cast("long") / 60)
    )

    def group_by_window(df: DataFrame) -> GroupedData:
        exploded_df = df.withColumn(
            "interval_minutes", explode(lit(list(interval_minutes)))
        )
        start = expr("minute - minute % interval_minutes AS datetime")
        return exploded_df.groupBy("interval_minutes", start)

    device_minutes = minute_df.select("minute", "fingerprint").distinct()
    gaps = device_minutes.withColumn(
        "pause", _time_since_previous("minute", ["fingerprint"], max(interval_minutes))
    )
    first_seen_count = _sum_where(
        expr("pause > minute % interval_minutes"), col("count")
    )
    return (
        group_by_window(gaps.groupBy("minute", "pause").count())
        .agg(first_seen_count.alias("unique_devices"))
        .join(
            group_by_window(minute_df).agg(*window_aggregates()[1:]),
            ["interval_minutes", "datetime"],
        )
        .filter("occupancy IS NOT NULL")
        .withColumn("datetime", origin + col("datetime") * MINUTE)
    )


def collect_distinct_dates(df: DataFrame, time_col: str) -> list[date]:
    """Collect the sorted distinct dates of a non-null column. The result is small at any scale."""
    return sorted(row[0] for row in df.select(to_date(time_col)).distinct().collect())


def preview(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return the first five rows, sorted by `order_cols`."""
    return df.orderBy(*order_cols).limit(PREVIEW_ROWS)


def hourly_activity(records: DataFrame) -> DataFrame:
    """Count distinct devices per hour from the first record to the last, filling gaps with 0."""
    by_hour = records.groupBy(window_start("datetime", HOUR).alias("hour_start"))
    hourly_counts = materialize(
        by_hour.agg(count_distinct("fingerprint").alias("unique_devices"))
    )

    # One outlier date can extend the range by centuries, so repartition days before exploding hours.
    midnight = col("day").cast("timestamp_ntz")
    hours_of_day = sequence(midnight, midnight + (DAY - HOUR), lit(HOUR))
    hour_spine = (
        hourly_counts.agg(
            F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
        )
        .withColumn("day", explode(sequence(to_date("first"), to_date("last"))))
        .repartition("day")
        .withColumn("hour_start", explode(hours_of_day))
        .filter("hour_start BETWEEN first AND last")
        .select("hour_start", lit(0).alias("unique_devices"))
    )
    total = F.sum("unique_devices").alias("unique_devices")
    return hourly_counts.unionByName(hour_spine).groupBy("hour_start").agg(total)


def count_sliding_windows(
    records: DataFrame, length: timedelta = 30 * MINUTE, step: timedelta = 5 * MINUTE
) -> DataFrame:
    """Count distinct devices, distinct addresses and requests per room in sliding windows.

    To avoid replicating records into every overlapping window, they are pre-aggregated into panes
    of length `step`. A value only counts towards windows that exclude its previous pane.
    """
    if length % step:
        raise ValueError("The window length must be a multiple of the step")
    pane_requests = _count_requests_by_identifier(
        with_window(records, step), "room_id", "window_start"
    )
    gap = _time_since_previous(
        "window_start", ["value", "is_device", "room_id"], length
    )
    panes = (
        pane_requests.withColumn("pause", gap)
        .groupBy(*ROOM_WINDOW_KEYS, "is_device", "pause")
        .agg(count("*").alias("values"), F.sum("requests").alias("requests"))
        .withColumn("steps_back", explode(sequence(lit(0), lit(length // step - 1))))
    )
    offset = col("steps_back") * step
    first_seen_count = when(offset < col("pause"), col("values")).otherwise(0)
    is_device = col("is_device")
    return panes.groupBy(
        "room_id", (col("window_start") - offset).alias("window_start")
    ).agg(
        _sum_where(is_device, first_seen_count).alias("unique_devices"),
        _sum_where(~is_device, first_seen_count).alias("unique_addresses"),
        _sum_where(is_device, col("requests")).alias("total_requests"),
    )


def count_rollup(records: DataFrame) -> DataFrame:
    """Count exact distinct devices and addresses per room and day, per room, per day and overall.

    Every stage is partially aggregated before the shuffle, so an address seen in all rooms on
    all days does not cause skew.
    """
    daily_requests = _count_requests_by_identifier(
        records.withColumn("day", to_date("datetime")), "room_id", "day"
    )
    grains = expr(
        """stack(4, 'room_day', room_id, day, 'room', room_id, NULL, 'day', NULL, day,
            'total', NULL, NULL) AS (grain, room_id, day)"""
    )
    group_keys = ["grain", "room_id", "day"]
    is_device = col("is_device")
    return (
        daily_requests.select("is_device", "value", "requests", grains)
        .groupBy(*group_keys, "is_device", "value")
        .agg(F.sum("requests").alias("requests"))
        .groupBy(*group_keys)
        .agg(
            _sum_where(is_device, col("requests")).alias("total_requests"),
            count_if(is_device).alias("unique_devices"),
            count_if(~is_device).alias("unique_addresses"),
        )
    )


def _get_first_midnight(records: DataFrame) -> datetime:
    first_day = records.agg(F.min(to_date("datetime"))).first()[0] or date.min
    return datetime.combine(first_day, time.min)


def _time_since_previous(
    time_col: str, partition_cols: Sequence[str], max_gap: timedelta | int
) -> Column:
    """Return the time since the partition's previous row, capped at and defaulting to `max_gap`."""
    prev_time = lag(time_col).over(
        Window.partitionBy(*partition_cols).orderBy(time_col)
    )
    return least(col(time_col) - prev_time, lit(max_gap))


def _count_requests_by_identifier(records: DataFrame, *keys: str) -> DataFrame:
    """Count requests per `keys` and `value` (a fingerprint if `is_device`, else an address)."""
    unpivot_expr = expr("stack(2, true, fingerprint, false, src) AS (is_device, value)")
    identifiers = records.select(*keys, unpivot_expr).filter("value IS NOT NULL")
    return identifiers.groupBy(*keys, "is_device", "value").agg(
        count("*").alias("requests")
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))
