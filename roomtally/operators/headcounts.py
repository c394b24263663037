"""Occupancy labels derived from the manual headcount log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from roomtally.functions.times import HOUR, MICROSECOND, seconds_between, window_start
from roomtally.operators.joins import lookup_join
from roomtally.operators.ordered import with_next_row
from roomtally.operators.visits import with_trailing_counts
from roomtally.operators.windows import INTERVAL, ROOM_WINDOW_KEYS, with_window

COUNT_KEY = ("room_id", "counted_at")
COUNT_TTL = HOUR


def get_latest_valid_counts(entries: DataFrame) -> DataFrame:
    """Return the latest complete entry per room and time, breaking ties by highest `count_id`."""
    latest = F.max(struct("entered_at", "count_id", "people")).alias("latest")
    valid_df = entries.filter("counted_at IS NOT NULL AND people IS NOT NULL")
    return valid_df.groupBy(*COUNT_KEY).agg(latest).select(*COUNT_KEY, "latest.*")


def build_count_intervals(counts: DataFrame, ttl: timedelta = COUNT_TTL) -> DataFrame:
    """Build each count's validity interval [`holds_from`, `holds_until`), split by time window.

    A count is valid until the room's next count or until `ttl` expires, whichever comes first.
    """
    counted_at = col("counted_at")
    start = col("window_start")
    return (
        with_next_row(
            counts, ["room_id"], ["counted_at"], ["counted_at"], to_date(counted_at)
        )
        .withColumn("until", least("following.counted_at", counted_at + ttl))
        .withColumn("window_start", window_start(counted_at, INTERVAL))
        .withColumn(
            "window_start",
            explode(sequence(start, col("until") - MICROSECOND, lit(INTERVAL))),
        )
        .select(
            *ROOM_WINDOW_KEYS,
            "count_id",
            "people",
            greatest(counted_at, start).alias("holds_from"),
            least("until", start + INTERVAL).alias("holds_until"),
        )
    )


def label_records(records: DataFrame, counts: DataFrame) -> DataFrame:
    """Fill missing labels from the headcount in effect, adding `label_source` and `count_id`.

    Each record is compared only with the intervals in its own window. There are at most ten, since
    counts have minute granularity.
    """
    join_condition = (
        "occupancy IS NULL AND datetime >= holds_from AND datetime < holds_until"
    )
    label_source = (
        when(isnotnull("occupancy"), "capture")
        .when(isnotnull("people"), "headcount")
        .otherwise("none")
    )
    return (
        lookup_join(
            with_window(records),
            build_count_intervals(counts),
            ROOM_WINDOW_KEYS,
            where=join_condition,
        )
        .withColumn("label_source", label_source)
        .withColumn("occupancy", coalesce("occupancy", col("people").cast("double")))
        .select(*records.columns, "label_source", "count_id")
    )


def compute_time_weighted_labels(records: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute time-weighted and request-weighted occupancy for each window covered by a headcount.

    The request-weighted mean is biased towards periods of high probe traffic; the time-weighted
    mean is not.
    """
    seconds = seconds_between(col("holds_from"), col("holds_until"))
    durations = build_count_intervals(counts).select(
        *ROOM_WINDOW_KEYS, "people", seconds.alias("seconds")
    )
    labels = (
        with_window(records)
        .filter("occupancy IS NOT NULL")
        .select(*ROOM_WINDOW_KEYS, "occupancy")
    )
    return (
        durations.unionByName(labels, allowMissingColumns=True)
        .groupBy(*ROOM_WINDOW_KEYS)
        .agg(
            F.sum("seconds").alias("covered_seconds"),
            expr("sum(people * seconds) / sum(seconds) AS time_weighted"),
            avg("occupancy").alias("request_weighted"),
        )
        .filter("covered_seconds > 0")
    )


def with_trailing_activity(
    counts: DataFrame, records: DataFrame, lookback: timedelta = INTERVAL
) -> DataFrame:
    """Add `unique_devices` and `total_requests` over the `lookback` period up to each count."""
    probe_events = records.selectExpr(
        "room_id", "datetime", "fingerprint", "1 requests", "false asks"
    )
    query_points = counts.dropna(subset=COUNT_KEY).selectExpr(
        "room_id",
        "counted_at AS datetime",
        "0 AS requests",
        "true AS asks",
        "struct(*) AS entry",
    )
    totals = with_trailing_counts(
        probe_events.unionByName(query_points, allowMissingColumns=True), lookback
    )
    return totals.select("entry.*", "unique_devices", "total_requests")
