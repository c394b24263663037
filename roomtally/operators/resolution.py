"""Unsupervised entity resolution from addresses to physical devices, and from devices to people."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    lit,
    lower,
    when,
    xxhash64,
    zeroifnull,
)

from roomtally.functions.text import strip_whitespace
from roomtally.functions.times import HOUR, MICROSECOND, MINUTE, epoch_micros
from roomtally.operators.joins import lookup_join
from roomtally.operators.senders import IS_PERSISTENT_ADDRESS
from roomtally.operators.tracking import find_device_visits
from roomtally.operators.windows import ROOM_WINDOW_KEYS, with_window
from roomtally.sources.workspace import RECORD_CODEC, materialize

# Maximum RSSI difference, in dB, between consecutive addresses of a stationary device.
SIGNAL_STEP = 6
# Maximum RSSI range, in dB, of a stationary device over one window.
SIGNAL_SPAN = 15

# Shorter visits come from passers-by, and longer ones from fixed equipment.
MIN_STAY_DURATION = 20 * MINUTE
MAX_STAY_DURATION = 12 * HOUR
# Maximum RSSI difference, in dB, between devices carried by the same person.
COMPANION_SIGNAL = 4
# Weight of the site-wide prior. A room's own data dominates once it has more visits than this.
PRIOR_STAYS = 10
# Offset of the control sample in `COMPANION_SIGNAL` steps, far enough to exclude true companions.
_CONTROL_STEPS = 4


def physical_devices(records: DataFrame) -> DataFrame:
    """Estimate the minimum number of devices that explains the addresses in each room window.

    Each persistent address counts as one device. Randomized addresses are attributed to the same
    device if they have the same frame content and similar RSSI, and are not active in the same
    second. Sequence numbers are not used. Records with a null address add a device only if no
    similar record was seen. To avoid pairwise comparison, addresses are counted per whole dB and
    second, which gives a bounded grid per frame content regardless of how crowded the window is.
    """
    group_cols = [*ROOM_WINDOW_KEYS, "lasting", "content"]
    boundary_events = "stack(2, first, named, named, last + 1, -named, 0) AS (second, change, addresses)"
    grid_df = (
        _build_tracks(records)
        .selectExpr(*group_cols, "level", boundary_events)
        .groupBy(*group_cols, "level", "second")
        .agg(F.sum("change").alias("change"), F.sum("addresses").alias("addresses"))
    )
    level_window = Window.partitionBy(*group_cols).orderBy("level")
    time_window = Window.partitionBy(*group_cols, "spot").orderBy("second")
    min_devices_for_span = ceil((F.max("level") - F.min("level") + 1) / SIGNAL_SPAN)
    clusters_df = (
        grid_df.withColumn(
            "apart", col("level") - lag("level").over(level_window) > SIGNAL_STEP
        )
        .withColumn("spot", count_if("apart").over(level_window))
        .withColumn("in_use", F.sum("change").over(time_window))
        .groupBy(*group_cols, "spot")
        .agg(
            F.sum("addresses").alias("addresses"),
            greatest(F.max("in_use"), min_devices_for_span).alias("devices"),
        )
    )
    return (
        clusters_df.groupBy(*ROOM_WINDOW_KEYS)
        .agg(
            F.sum("addresses").alias("addresses"),
            expr("sum(IF(lasting, addresses, 0)) AS lasting_devices"),
            expr("sum(IF(lasting, 0, devices)) AS randomizing_devices"),
        )
        .withColumn("physical_devices", expr("lasting_devices + randomizing_devices"))
    )


def _build_tracks(records: DataFrame) -> DataFrame:
    """Return the content hash, RSSI level and first and last second seen per window and address."""
    content_hash = when(isnotnull("dot11elt"), xxhash64(strip_whitespace("dot11elt")))
    offset_seconds = expr("CAST(datetime - window_start AS BIGINT)")
    return (
        with_window(records)
        .withColumns({"content": content_hash, "address": lower("src")})
        .groupBy(
            *ROOM_WINDOW_KEYS, "address", expr("nvl2(src, NULL, content) AS nameless")
        )
        .agg(
            expr(f"count_if({IS_PERSISTENT_ADDRESS}) > 0 AS lasting"),
            F.min("content").alias("content"),
            floor(avg("rssi")).alias("level"),
            F.min(offset_seconds).alias("first"),
            F.max(offset_seconds).alias("last"),
        )
        .withColumn("named", isnotnull("address").cast("int"))
    )


def devices_per_person(
    visits_df: DataFrame, time_tolerance: timedelta = 5 * MINUTE
) -> DataFrame:
    """Estimate the average number of devices per person for each room with qualifying visits.

    One person's devices arrive and leave within `time_tolerance` and have similar RSSI. A device
    with k such companions represents 1 / (k + 1) people, which is the integral of z^k from 0 to 1.
    Unrelated devices that match by chance multiply the mean of z^k by a separate factor. That
    factor is measured on a control sample with the same times but a different RSSI, and divided
    out. The estimate therefore assumes no distribution of devices per person and is robust to
    crowds on a shared schedule. Neighbours are counted on a grid of arrival, departure and RSSI,
    so pairs are never enumerated.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(epoch_micros(col(time_col)) / (time_tolerance // MICROSECOND))

    has_valid_duration = (col("visit_end") - col("visit_start")).between(
        MIN_STAY_DURATION, MAX_STAY_DURATION
    )
    cells_df = materialize(
        visits_df.filter(has_valid_duration)
        .groupBy(
            "room_id",
            time_bucket("visit_start").alias("arrival"),
            time_bucket("visit_end").alias("departure"),
            floor(col("rssi") / COMPANION_SIGNAL).alias("signal"),
        )
        .count()
    )
    mean_signal_df = cells_df.groupBy("room_id").agg(avg("signal").alias("middle"))
    control_signal = expr(
        f"signal + IF(signal < middle, {_CONTROL_STEPS}, -{_CONTROL_STEPS})"
    )
    cells_df = lookup_join(cells_df, mean_signal_df, ["room_id"]).withColumn(
        "control", control_signal
    )

    # Correct for the control RSSI levels being more or less common in the room than the devices' own.
    ratio = expr(
        "coalesce(try_divide(sum(own * (near - 1D)), sum(1D * controls * near)), 1)"
    )
    exposure_df = (
        _count_neighbour_stays(cells_df).groupBy("room_id").agg(ratio.alias("ratio"))
    )
    shares_df = materialize(
        _count_neighbour_stays(cells_df, "arrival", "departure")
        .withColumn("z", explode(lit([(step + 0.5) / 20 for step in range(20)])))
        .groupBy("room_id", "z")
        .agg(
            F.sum("own").alias("stays"),
            expr("sum(own * pow(z, near - 1)) / sum(own) AS seen"),
            expr("sum(controls * pow(z, near)) / sum(controls) AS by_chance"),
        )
        .join(exposure_df, "room_id")
        .groupBy("room_id", "stays")
        .agg(expr("avg(least(1, try_divide(seen, pow(by_chance, ratio)))) AS share"))
    )
    site_share = shares_df.selectExpr("sum(share * stays) / sum(stays)").scalar()
    people_sql = f"greatest(1, stays * share + {PRIOR_STAYS} * site)"
    return shares_df.withColumn("site", site_share).selectExpr(
        "room_id",
        "stays",
        f"greatest(1, (stays + {PRIOR_STAYS}) / {people_sql}) AS devices_per_person",
    )


def _count_neighbour_stays(cells_df: DataFrame, *time_cols: str) -> DataFrame:
    """Count visits in each cell (`own`), using it as control (`controls`) and within one cell (`near`)."""
    axes = [*time_cols, "signal"]
    expanded_df = cells_df.withColumn("own", col("count"))
    for axis in axes:
        expanded_df = expanded_df.withColumn(
            "step", explode(lit([-1, 0, 1]))
        ).withColumns(
            {axis: col(axis) + col("step"), "own": expr("IF(step = 0, own, 0)")}
        )
    controls_df = cells_df.selectExpr(
        "room_id", *time_cols, "control AS signal", "count AS controls"
    )
    sum_cols = {"own": "own", "controls": "controls", "near": "count"}
    return (
        expanded_df.unionByName(controls_df, allowMissingColumns=True)
        .groupBy("room_id", *axes)
        .agg(
            *[
                zeroifnull(F.sum(column)).alias(name)
                for name, column in sum_cols.items()
            ]
        )
        .filter("own + controls > 0")
    )


def estimate_people_from_devices(records: DataFrame) -> DataFrame:
    """Estimate people per room window as physical devices divided by the room's devices per person.

    Rooms with no qualifying visits have no data for the ratio and default to one device per person.
    """
    input_cols = ("room_id", "datetime", "src", "randomized", "dot11elt", "rssi")
    records = materialize(records.select(*input_cols), RECORD_CODEC)
    devices_df = physical_devices(records).select(*ROOM_WINDOW_KEYS, "physical_devices")
    return (
        lookup_join(
            devices_df, devices_per_person(find_device_visits(records)), ["room_id"]
        )
        .fillna({"stays": 0, "devices_per_person": 1.0})
        .withColumn("estimated_people", expr("physical_devices / devices_per_person"))
    )
