"""Sessionization of records into visits, and metrics derived from visit intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from roomtally.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    seconds_between,
    window_start,
)
from roomtally.operators.groups import partition_by_group_size
from roomtally.operators.joins import lookup_join
from roomtally.operators.ordered import with_running_totals, with_next_row
from roomtally.operators.windows import INTERVAL
from roomtally.sources.workspace import materialize

VISIT_GAP = 30 * MINUTE
# For trailing counts: the time bucket size in window lengths, and the maximum rows per task.
STRETCH_LENGTHS, STRETCH_ROWS = 12, 400_000

_STRETCH = ("_stretch", "room_id")
_TOTALS = ("unique_devices", "total_requests")


def build_partial_visits(
    records: DataFrame,
    gap: timedelta = VISIT_GAP,
    id_col: str = "src",
    more: Sequence[Column] = (),
) -> DataFrame:
    """Pre-aggregate records per room, sender and `gap`-long time bucket, with `more` aggregates.

    Records in the same bucket always belong to the same visit, and a sender has at most one
    partial visit per bucket regardless of its traffic.
    """
    return (
        records.filter(isnotnull(id_col))
        .groupBy("room_id", id_col, window_start("datetime", gap).alias("slot"))
        .agg(
            F.min("datetime").alias("visit_start"),
            F.max("datetime").alias("visit_end"),
            count("*").alias("requests"),
            F.max("rssi").alias("max_rssi"),
            *more,
        )
        .drop("slot")
    )


def merge_partial_visits(
    partial_visits: DataFrame,
    gap: timedelta = VISIT_GAP,
    id_col: str = "src",
    more: Sequence[Column] = (),
) -> DataFrame:
    """Merge partial or previously merged visits that overlap or are at most `gap` apart."""
    sender_spec = Window.partitionBy(id_col, "room_id").orderBy("visit_start")
    max_prev_end = F.max("visit_end").over(
        sender_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.min("visit_start")
    end = F.max("visit_end")
    return (
        partial_visits.withColumn("opens", col("visit_start") - max_prev_end > gap)
        .withColumn("visit_no", count_if("opens").over(sender_spec))
        .groupBy("room_id", id_col, "visit_no")
        .agg(
            start.alias("visit_start"),
            end.alias("visit_end"),
            seconds_between(start, end).alias("dwell_seconds"),
            F.sum("requests").alias("requests"),
            F.max("max_rssi").alias("max_rssi"),
            *more,
        )
        .drop("visit_no")
    )


def find_visits(
    records: DataFrame, gap: timedelta = VISIT_GAP, id_col: str = "src"
) -> DataFrame:
    """Sessionize records per sender and room. Inactivity longer than `gap` ends a visit."""
    return merge_partial_visits(build_partial_visits(records, gap, id_col), gap, id_col)


def sum_covering_spans(
    instants: DataFrame, spans: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """For each distinct `room_id` and `at`, sum `value_cols` over the room's spans that cover it.

    A span is the half-open interval [`start`, `stop`). A running sum avoids a range join between
    spans and instants: each span adds its values at `start` and subtracts them at `stop`.
    """

    def build_delta(time_col: str, sign: int):
        return struct(
            col(time_col).alias("at"), *[(col(c) * sign).alias(c) for c in value_cols]
        )

    deltas = spans.select(
        "room_id", inline(array(build_delta("start", 1), build_delta("stop", -1)))
    )
    query_points = instants.select("room_id", "at", lit(True).alias("asked"))
    timeline = (
        deltas.unionByName(query_points, allowMissingColumns=True)
        .groupBy("room_id", "at")
        .agg(F.max("asked").alias("asked"), *[F.sum(c).alias(c) for c in value_cols])
        .withColumn("minute", window_start("at", MINUTE))
    )
    totals = with_running_totals(
        timeline, ["room_id"], "at", value_cols, slice_by=col("minute")
    )
    sum_exprs = [coalesce(f"running_{c}", lit(0)).alias(c) for c in value_cols]
    return totals.filter("asked").select("room_id", "at", *sum_exprs)


def build_presence_spans(records: DataFrame, length: timedelta = INTERVAL) -> DataFrame:
    """Build spans in which a fingerprint was seen less than `length` ago, each worth 1 device."""
    return find_visits(records, length, "fingerprint").select(
        "room_id",
        col("visit_start").alias("start"),
        (col("visit_end") + length).alias("stop"),
        lit(1).alias("unique_devices"),
    )


def with_trailing_counts(df: DataFrame, length: timedelta = INTERVAL) -> DataFrame:
    """Return rows flagged `asks`, with their room's trailing `unique_devices` and `total_requests`.

    These are the distinct count of non-null `fingerprint` values and the sum of `requests` over the
    `length` up to and including the row's `datetime`. Rows are bucketed by time and replicated into
    the next bucket if they affect its counts, so only one shuffle is needed.
    """
    bucket_size = STRETCH_LENGTHS * length
    bucket_start = col("_stretch")
    overlaps_next = col("datetime") + length > bucket_start + bucket_size
    copy_flags = when(overlaps_next, lit([False, True])).otherwise(lit([False]))
    bucketed_df = (
        df.withColumn("_stretch", window_start("datetime", bucket_size))
        .withColumn("_copy", explode(copy_flags))
        .withColumn(
            "_stretch",
            when(col("_copy"), bucket_start + bucket_size).otherwise(bucket_start),
        )
        .withColumn("asks", expr("asks AND NOT _copy"))
        .drop("_copy")
    )
    regular_df, skewed_df = partition_by_group_size(bucketed_df, _STRETCH, STRETCH_ROWS)
    counts_df = _trailing_counts_local(regular_df, length).select(*df.columns, *_TOTALS)
    if skewed_df is None:
        return counts_df
    return counts_df.unionByName(
        _trailing_counts_distributed(skewed_df, length).select(counts_df.columns)
    )


def _trailing_counts_local(df: DataFrame, length: timedelta) -> DataFrame:
    """Compute running totals that add each row at its timestamp and subtract it `length` later."""
    event_time = col("datetime")
    is_expiry = col("_leaving")
    device_spec = Window.partitionBy(*_STRETCH, "fingerprint").orderBy(event_time)

    def flag_boundary(gap: Column) -> Column:
        return (isnotnull("fingerprint") & coalesce(gap > length, lit(True))).cast(
            "int"
        )

    boundary_flags = {
        "_opens": flag_boundary(event_time - lag(event_time).over(device_spec)),
        "_closes": flag_boundary(lead(event_time).over(device_spec) - event_time),
    }
    delta_exprs = {
        "_at": when(is_expiry, event_time + length).otherwise(event_time),
        "unique_devices": expr("IF(_leaving, -_closes, _opens)"),
        "total_requests": expr("IF(_leaving, -requests, requests)"),
    }
    cumulative_spec = Window.partitionBy(*_STRETCH).orderBy("_at")
    return (
        df.withColumns(boundary_flags)
        .withColumn("_leaving", explode(lit([False, True])))
        .withColumns(delta_exprs)
        .withColumns({name: F.sum(name).over(cumulative_spec) for name in _TOTALS})
        .filter("asks AND NOT _leaving")
    )


def _trailing_counts_distributed(df: DataFrame, length: timedelta) -> DataFrame:
    """Compute trailing counts for buckets too large for one task, treating each as its own room."""
    df = materialize(df.withColumn("room_id", struct(*_STRETCH)))
    request_spans = df.select(
        "room_id",
        col("datetime").alias("start"),
        (col("datetime") + length).alias("stop"),
        col("requests").alias("total_requests"),
    )
    device_spans = build_presence_spans(
        df.withColumn("rssi", lit(None).cast("double")), length
    )
    query_df = df.filter("asks").withColumn("at", col("datetime"))
    totals = sum_covering_spans(
        query_df,
        device_spans.unionByName(request_spans, allowMissingColumns=True),
        _TOTALS,
    )
    return lookup_join(query_df, totals, ["at", "room_id"]).withColumn(
        "room_id", col("room_id.room_id")
    )


def training_rows(records: DataFrame, length: timedelta = INTERVAL) -> DataFrame:
    """Return labelled records with `n_devices`, the room's trailing distinct fingerprint count.

    The count includes unlabelled records and records with the same timestamp, but not later ones.
    """
    key_cols = ("file_name", "line_no", "room_id", "datetime")
    measure_cols = ("rssi", "ch_freq", "idx", "seq_num", "occupancy")
    helper_exprs = ("1 AS requests", "occupancy IS NOT NULL AS asks")
    projected_df = records.selectExpr(
        *key_cols, *measure_cols, "fingerprint", *helper_exprs
    )
    return with_trailing_counts(projected_df, length).select(
        *key_cols, col("unique_devices").alias("n_devices"), *measure_cols
    )


def get_daily_peak_concurrency(visits: DataFrame) -> DataFrame:
    """Return the peak number of concurrent visits per room and day, and when it is first reached.

    Visits include both endpoints. Concurrency only rises when a visit starts, so it is enough to
    evaluate it at visit starts and at the midnights that visits cross.
    """
    intervals = materialize(visits.select("room_id", "visit_start", "visit_end"))
    days = explode(sequence(to_date("visit_start"), to_date("visit_end")))
    instants = intervals.withColumn("day", days).withColumn(
        "at", greatest("visit_start", col("day").cast("timestamp_ntz"))
    )
    spans = intervals.withColumns(
        {
            "start": col("visit_start"),
            "stop": col("visit_end") + MICROSECOND,
            "open": lit(1),
        }
    )
    return (
        sum_covering_spans(instants, spans, ["open"])
        .groupBy("room_id", to_date("at").alias("day"))
        .agg(
            F.max("open").alias("peak_devices"),
            min_by("at", struct(-col("open"), "at")).alias("peak_at"),
        )
    )


def get_room_transitions(visits: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Aggregate moves between rooms: a sender's consecutive visits, at most `max_gap` apart."""
    order_cols = ["visit_start", "room_id"]
    intervals = visits.select("src", *order_cols, "visit_end")
    end = col("visit_end")
    next_start = col("following.visit_start")
    return (
        with_next_row(
            intervals, ["src"], order_cols, order_cols, slice_by=to_date("visit_start")
        )
        .filter(
            expr("following.room_id <> room_id")
            & next_start.between(end, end + max_gap)
        )
        .groupBy(expr("room_id AS from_room"), expr("following.room_id AS to_room"))
        .agg(
            count("*").alias("moves"),
            count_distinct("src").alias("addresses"),
            avg(seconds_between(end, next_start)).alias("avg_gap_seconds"),
        )
    )
