"""Distribution statistics for signal strength (RSSI).

RSSI has low cardinality, so each operator works on pre-aggregated counts per value.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from roomtally.operators.ordered import quantile, with_running_totals
from roomtally.sources.workspace import materialize, create_literal_df

BINS = 50
GRID_POINTS = 200

# Initial mean of each mixture component, in dBm.
MIXTURE_START = {"far": -85.0, "near": -55.0}
MIXTURE_START_VARIANCE = 25.0
MIXTURE_MIN_VARIANCE = 1.0
MIXTURE_ITERATIONS = 50
# Approximate number of rooms per batch, which bounds the parameters broadcast in each iteration.
MIXTURE_ROOMS = 100_000


def count_by_rssi(records: DataFrame) -> DataFrame:
    """Count records per `rssi`, materialized for reuse by the histogram and the density estimate."""
    return materialize(
        records.groupBy(col("rssi").cast("double").alias("rssi")).count()
    )


def compute_histogram(counts_df: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute frequencies in equal-width bins over the observed range, including empty bins.

    A value on an edge belongs to the upper bin, and the maximum to the last. A constant signal is
    given a range of 1 dBm around it.
    """
    spark = counts_df.sparkSession
    schema = "bin int, bin_start double, bin_end double, frequency bigint"
    low, high = counts_df.agg(F.min("rssi"), F.max("rssi")).first()
    if low is None:
        return create_literal_df(spark, [], schema)
    if low == high:
        low, high = low - 0.5, high + 0.5

    width = (Fraction(high) - Fraction(low)) / bins
    edges = [Fraction(low) + width * step for step in range(bins + 1)]
    lower_edges = lit([_ceil_to_double(edge) for edge in edges[:-1]])
    bin_no = size(F.filter(lower_edges, lambda edge: edge <= col("rssi")))
    frequencies = dict(counts_df.groupBy(bin_no.alias("bin")).sum("count").collect())
    rows = [
        (i, float(edges[i - 1]), float(edges[i]), frequencies.get(i, 0))
        for i in range(1, bins + 1)
    ]
    return create_literal_df(spark, rows, schema)


def _ceil_to_double(edge: Fraction) -> float:
    nearest = float(edge)
    return nearest if nearest >= edge else math.nextafter(nearest, math.inf)


def density(
    counts_df: DataFrame, num_points: int = GRID_POINTS, bins: int = BINS
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a uniform grid over the observed range.

    `scaled_frequency` is the same curve on the scale of a histogram with `bins` bins. The result
    is empty unless there are at least two distinct RSSI values.
    """
    value, count = col("rssi"), col("count")
    low, high, n, total = counts_df.agg(
        F.min(value), F.max(value), F.sum(count), F.sum(count * value)
    ).first()
    if low == high:
        schema = "point int, rssi double, density double, scaled_frequency double"
        return create_literal_df(counts_df.sparkSession, [], schema)
    sum_of_squares = counts_df.agg(F.sum(count * F.pow(value - total / n, 2))).first()[
        0
    ]
    bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2

    point = col("point")
    grid_rssi = when(point == num_points, high).otherwise(
        low + (point - 1) * (high - low) / (num_points - 1)
    )
    kernel_sum = F.sum(count * exp(-F.pow((grid_rssi - value) / bandwidth, 2) / 2))
    return (
        counts_df.withColumn("point", explode(sequence(lit(1), lit(num_points))))
        .groupBy("point")
        .agg((kernel_sum / (n * bandwidth * math.sqrt(math.tau))).alias("density"))
        .select(
            "point",
            grid_rssi.alias("rssi"),
            "density",
            (col("density") * (n * (high - low) / bins)).alias("scaled_frequency"),
        )
    )


def get_channel_signal_profile(records: DataFrame) -> DataFrame:
    """Compute traffic share and RSSI mean, standard deviation and exact quantiles per room and channel."""
    channel_keys = ["room_id", "ch_freq"]
    counts_df = records.groupBy(*channel_keys, "rssi").agg(
        F.count("*").alias("count"), F.sum("rssi").alias("signal")
    )
    cumulative_df = with_running_totals(
        counts_df, channel_keys, "rssi", ["count", "signal"], slice_by=floor("rssi")
    )
    mean = col("total_signal") / col("total_count")
    sum_of_squares = F.sum(col("count") * F.pow(col("rssi") - mean, 2))
    profile_df = cumulative_df.groupBy(*channel_keys).agg(
        F.sum("count").alias("requests"),
        F.max(mean).alias("avg_rssi"),
        sqrt(try_divide(sum_of_squares, F.sum("count") - 1)).alias("std_rssi"),
        quantile("rssi", 0.1).alias("p10_rssi"),
        quantile("rssi", 0.5).alias("median_rssi"),
        quantile("rssi", 0.9).alias("p90_rssi"),
    )
    share = col("requests") / F.sum("requests").over(Window.partitionBy("room_id"))
    return profile_df.select(
        *channel_keys, "requests", share.alias("room_share"), *profile_df.columns[3:]
    )


def fit_near_far_mixture(
    records: DataFrame, iterations: int = MIXTURE_ITERATIONS
) -> DataFrame:
    """Fit a two-component Gaussian mixture to each room's RSSI: devices inside and passing by.

    Records are counted by exact RSSI value, and each expectation-maximization iteration is one
    aggregation over those counts.
    """
    counts_df = materialize(records.groupBy("room_id", "rssi").count())
    rooms = counts_df.select("room_id").distinct()
    num_batches = max(1, math.ceil(rooms.count() / MIXTURE_ROOMS))
    batch_filters = [
        pmod(xxhash64("room_id"), num_batches) == i for i in range(num_batches)
    ]
    fits = (
        _fit_mixtures(counts_df.filter(in_batch), rooms.filter(in_batch), iterations)
        for in_batch in batch_filters
    )
    return reduce(DataFrame.unionByName, map(materialize, fits))


def _fit_mixtures(counts_df: DataFrame, rooms: DataFrame, iterations: int) -> DataFrame:
    """Fit one bounded batch of rooms, holding parameters in arrays indexed by room and component."""
    spark = counts_df.sparkSession
    room_ids = [row.room_id for row in rooms.collect()]
    mean = np.tile(list(MIXTURE_START.values()), (len(room_ids), 1))
    variance, weight = np.full_like(mean, MIXTURE_START_VARIANCE), np.full_like(
        mean, 0.5
    )

    # Moments are taken about the previous mean, so one pass gives both the new mean and variance.
    log_probs = [
        f"(height[{n}] - pow(rssi - mean[{n}], 2) / (2 * variance[{n}]))"
        for n in (0, 1)
    ]
    moments_sql = ", ".join(
        f"sum(count / (1 + exp({log_probs[1 - n]} - {log_probs[n]})) * pow(rssi - mean[{n}], {power}))"
        for power in range(3)
        for n in (0, 1)
    )
    params_schema = ", ".join(
        f"{name} array<double>" for name in ("height", "mean", "variance")
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(iterations if room_ids else 0):
            param_rows = zip(
                room_ids,
                range(len(room_ids)),
                np.log(weight / np.sqrt(variance)),
                mean,
                variance,
            )
            params_df = broadcast(
                create_literal_df(
                    spark, param_rows, f"room bigint, number int, {params_schema}"
                )
            )
            by_room = counts_df.join(params_df, expr("room_id <=> room")).groupBy(
                "number"
            )
            moments = [
                row[1]
                for row in sorted(by_room.agg(expr(f"array({moments_sql})")).collect())
            ]
            mass, first_moment, second_moment = np.split(np.array(moments), 3, axis=1)
            weight, mean_shift = (
                mass / mass.sum(axis=1, keepdims=True),
                first_moment / mass,
            )
            new_variance = np.maximum(
                second_moment / mass - mean_shift**2, MIXTURE_MIN_VARIANCE
            )
            mean, variance = np.where(
                mass > 0, [mean + mean_shift, new_variance], [mean, variance]
            )

    rows = [
        (room_id, *component)
        for room_id, *params in zip(
            room_ids, weight, mean, np.sqrt(variance), strict=True
        )
        for component in zip(MIXTURE_START, *params, strict=True)
    ]
    schema = "room_id bigint, component string, weight double, mean_rssi double, std_rssi double"
    return create_literal_df(spark, rows, schema)
