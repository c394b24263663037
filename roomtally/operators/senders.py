"""Sender analysis: fixed equipment, new and returning addresses, and vendor statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    lit,
    lower,
    nullif,
    to_date,
    trunc,
)

from roomtally.functions.text import strip_whitespace

# Matches records with a hardware address, which identifies one physical device over time.
IS_PERSISTENT_ADDRESS = "CAST(randomized AS BIGINT) = 0 AND src IS NOT NULL"
IS_RANDOMIZED_ADDRESS = "CAST(randomized AS BIGINT) = 1 AND src IS NOT NULL"


def find_fixed_equipment(
    records: DataFrame, min_hours: int = 6, min_days: int = 2
) -> DataFrame:
    """Find addresses seen in an empty room in at least `min_hours` hours and on `min_days` days."""
    # A bitmask with one bit per hour of the day avoids a distinct aggregation.
    empty_hours = expr(
        "bit_count(bit_or(IF(occupancy = 0, shiftleft(1, hour(datetime)), 0)))"
    )
    daily_df = (
        records.filter("src IS NOT NULL")
        .groupBy("room_id", "src", to_date("datetime"))
        .agg(
            empty_hours.alias("hours"),
            count("*").alias("rows"),
            F.sum("rssi").alias("signal"),
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
        )
    )
    senders_df = daily_df.groupBy("room_id", "src").agg(
        F.sum("hours").alias("empty_hours"),
        count_if(col("hours") > 0).alias("empty_days"),
        F.sum("rows").alias("requests"),
        (F.sum("signal") / F.sum("rows")).alias("avg_rssi"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    return senders_df.filter(
        (col("empty_hours") >= min_hours) & (col("empty_days") >= min_days)
    )


def count_new_and_returning(records: DataFrame, recent_days: int = 7) -> DataFrame:
    """Count persistent addresses per room and day, split by when they were last seen in the room."""
    prev_day = lag("day").over(Window.partitionBy("src", "room_id").orderBy("day"))
    days_away = col("days_away")
    return (
        records.filter(IS_PERSISTENT_ADDRESS)
        .select("room_id", "src", to_date("datetime").alias("day"))
        .distinct()
        .withColumn("days_away", datediff("day", prev_day))
        .groupBy("room_id", "day")
        .agg(
            count("*").alias("addresses"),
            count_if(days_away.isNull()).alias("new_addresses"),
            count_if(days_away <= recent_days).alias("recent_addresses"),
            count_if(days_away > recent_days).alias("lapsed_addresses"),
        )
    )


def randomization_by_vendor(records: DataFrame) -> DataFrame:
    """Compute the share of randomized requests per week and vendor (trimmed and lowercased)."""
    return records.groupBy(
        trunc(to_date("datetime"), "week").alias("week_start"),
        nullif(lower(strip_whitespace("src_vendor")), lit("")).alias("vendor"),
    ).agg(
        count("*").alias("requests"),
        count_distinct("src").alias("addresses"),
        avg((col("randomized").cast("long") == 1).cast("int")).alias(
            "randomized_share"
        ),
    )
