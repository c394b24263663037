"""Approximate aggregations using bounded-size sketches, for when exact ones shuffle too much data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from roomtally.functions.times import HOUR, seconds_between, window_start

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
_MERGE_PARTITIONS = 512


def estimate_hourly_counts(records: DataFrame) -> DataFrame:
    """Return exact request counts and approximate distinct devices and addresses per active hour."""

    def approx_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(_sketch_input(name), SKETCH_BITS))

    return records.groupBy(window_start("datetime", HOUR).alias("hour_start")).agg(
        count("*").alias("total_requests"),
        approx_distinct("fingerprint").alias("approx_devices"),
        approx_distinct("src").alias("approx_addresses"),
    )


def build_daily_sketches(records: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog `sketch` of fingerprints per room and day."""
    sketch = hll_sketch_agg(_sketch_input("fingerprint"), SKETCH_BITS).alias("sketch")
    return records.groupBy("room_id", to_date("datetime").alias("day")).agg(sketch)


def estimate_rolling_reach(sketches_df: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices over a trailing window of `days` for each room and day with a sketch."""
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("room_id", date_add("day", "age").alias("day"))
        .agg(
            F.min("age").alias("youngest"),
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_devices"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def estimate_arrival_lag(parsed_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of arrival lag per room, in seconds."""
    lags_df = parsed_df.withColumn(
        "lag", seconds_between(col("datetime"), col("arrived_at"))
    )
    quantiles = percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lags_df.groupBy("room_id").agg(
        count("*").alias("n_rows"),
        quantiles[0].alias("p50_seconds"),
        quantiles[1].alias("p90_seconds"),
        quantiles[2].alias("p99_seconds"),
        F.max("lag").alias("max_seconds"),
    )


def find_heavy_hitters(probes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the most frequent non-null addresses and their `approx_requests`.

    Every address with at least `min_share` of the non-null rows is returned, and none with less
    than half of that. One scan builds frequent-items sketches with an error below a fifth of
    `min_share`, so the long tail of one-off addresses is never shuffled. The sketches are merged
    in two stages to reduce the load on the final task.
    """
    max_items_tracked = math.ceil(15 / min_share)
    top_k = math.ceil(2 / min_share)
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        probes.filter("src IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_PARTITIONS)
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(src, {max_items_tracked}) sketch"),
        )
        # Spark cannot merge zero sketches. A constant grouping key skips the merge on empty input.
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), expr(top_k_sql).alias("senders"))
        .select("rows", inline("senders").alias("src", "approx_requests"))
        .filter(col("approx_requests") >= col("rows") * (0.75 * min_share))
        .drop("rows")
    )


def _sketch_input(name: str) -> Column:
    """Hash a string column, because the sketch would skip empty strings as if they were null."""
    return when(isnotnull(name), xxhash64(name))
