"""Room usage metrics derived from window features.

A room has at most one row per time window regardless of traffic, so these operators can
safely sort a room's windows within one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    hour,
    lit,
    median,
    row_number,
    to_date,
    weekday,
)

from roomtally.functions.times import DAY, HOUR, MICROSECOND, MINUTE, epoch_micros
from roomtally.operators.windows import INTERVAL, ROOM_WINDOW_KEYS

LAGS = {
    "devices_10m_ago": 10 * MINUTE,
    "devices_1d_ago": DAY,
    "devices_7d_ago": 7 * DAY,
}


def with_lag_features(windows: DataFrame) -> DataFrame:
    """Add device counts lagged by exactly 10 minutes, a day and a week, and the trailing hour mean.

    A missing window yields a null lag and counts as 0 in `trailing_hour_mean`.
    """
    room_spec = Window.partitionBy("room_id").orderBy("_micros")
    lag_features = {
        name: F.max("unique_devices").over(
            room_spec.rangeBetween(*[-lag // MICROSECOND] * 2)
        )
        for name, lag in LAGS.items()
    }
    last_hour_spec = room_spec.rangeBetween(
        (INTERVAL - HOUR) // MICROSECOND, Window.currentRow
    )
    lag_features["trailing_hour_mean"] = F.sum("unique_devices").over(
        last_hour_spec
    ) / (HOUR // INTERVAL)
    micros_df = windows.withColumn("_micros", epoch_micros(col("window_start")))
    return micros_df.withColumns(lag_features).drop("_micros")


def get_weekly_profile(windows: DataFrame) -> DataFrame:
    """Aggregate device counts and occupancy per room, weekday (1 is Monday) and hour."""
    return windows.groupBy(
        "room_id",
        (weekday("window_start") + 1).alias("day_of_week"),
        hour("window_start").alias("hour_of_day"),
    ).agg(
        count("*").alias("n_windows"),
        avg("unique_devices").alias("avg_devices"),
        count("occupancy").alias("labelled_windows"),
        avg("occupancy").alias("avg_occupancy"),
        F.max("occupancy").alias("max_occupancy"),
        avg((col("occupancy") > 0).cast("int")).alias("occupied_share"),
    )


def get_busiest_windows(windows: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` windows by device count per room and day. Ties go to the earlier one."""
    rank_spec = Window.partitionBy("room_id", "day").orderBy(
        desc("unique_devices"), "window_start"
    )
    return (
        windows.withColumn("day", to_date("window_start"))
        .withColumn("place", row_number().over(rank_spec))
        .filter(col("place") <= top_n)
        .select(
            "room_id", "day", "place", "window_start", "unique_devices", "occupancy"
        )
    )


def find_outlier_windows(windows: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Find windows more than `threshold` MADs from the median for their room and hour of day.

    The median absolute deviation (MAD), returned as `spread`, has a lower bound of one device.
    """
    room_hour_spec = Window.partitionBy("room_id", "hour")
    deviation = col("unique_devices") - col("usual_devices")
    return (
        windows.select(
            *ROOM_WINDOW_KEYS, "unique_devices", hour("window_start").alias("hour")
        )
        .withColumn("usual_devices", median("unique_devices").over(room_hour_spec))
        .withColumn(
            "spread", greatest(median(F.abs(deviation)).over(room_hour_spec), lit(1.0))
        )
        .withColumn("score", deviation / col("spread"))
        .filter(F.abs("score") > threshold)
        .drop("hour")
    )
