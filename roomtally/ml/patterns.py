"""Usage patterns: clustering of room-days by their hourly traffic distribution."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    lit,
    sqrt,
    to_date,
    zip_with,
)

from roomtally.ml.split import SEED
from roomtally.sources.workspace import materialize

HOURS_PER_DAY = 24
_PROFILES_PER_PARTITION = 100_000
_MAX_STARTS = 50


def compute_daily_profiles(records_df: DataFrame) -> DataFrame:
    """Compute a `profile` per room and day: the fraction of its records in each of the 24 hours."""
    fractions_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)"
        for hour in range(HOURS_PER_DAY)
    )
    hourly_counts_df = records_df.groupBy(
        "room_id", to_date("datetime").alias("day"), F.hour("datetime").alias("hour")
    ).count()
    return hourly_counts_df.groupBy("room_id", "day").agg(
        expr(f"array({fractions_sql}) AS profile")
    )


def cluster_days(
    profiles_df: DataFrame, num_clusters: int = 4, num_starts: int = 3
) -> DataFrame:
    """Cluster room-days with k-means, returning each one's `cluster_no` and `distance` to its centroid.

    Uses the lowest-cost fit of `num_starts` seeded runs. Runs that leave a cluster empty do not count.
    """
    profiles_df = materialize(profiles_df).withColumn(
        "vector", array_to_vector("profile")
    )
    distinct_df = (
        profiles_df.groupBy("profile")
        .count()
        .withColumn("vector", array_to_vector("profile"))
    )
    num_distinct = distinct_df.count()
    if min(num_distinct, num_clusters) < 2:
        return profiles_df.selectExpr(
            "room_id", "day", "1 AS cluster_no", "0D AS distance"
        )

    # Deterministic partitioning and ordering make the seeded runs reproducible.
    num_partitions = math.ceil(num_distinct / _PROFILES_PER_PARTITION)
    distinct_df = (
        distinct_df.repartition(num_partitions, "profile")
        .sortWithinPartitions("profile")
        .persist()
    )
    try:
        fits = list(
            islice(
                _iter_valid_kmeans_fits(distinct_df, min(num_distinct, num_clusters)),
                num_starts,
            )
        )
    finally:
        distinct_df.unpersist()
    if not fits:
        raise RuntimeError(
            f"None of {_MAX_STARTS} starts gave {num_clusters} non-empty clusters"
        )
    clustered_df = min(fits, key=lambda fit: fit.summary.trainingCost).transform(
        profiles_df
    )

    centroid_agg = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )
    centroids = [
        lit(row[1])
        for row in sorted(
            clustered_df.groupBy("prediction").agg(centroid_agg).collect()
        )
    ]
    diffs = zip_with(
        "profile", array(*centroids)[col("prediction")], lambda a, b: a - b
    )
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x))
    cluster_no = (col("prediction") + 1).alias("cluster_no")
    return clustered_df.select("room_id", "day", cluster_no, distance.alias("distance"))


def _iter_valid_kmeans_fits(
    profile_counts_df: DataFrame, num_clusters: int
) -> Iterator[KMeansModel]:
    kmeans = KMeans(
        featuresCol="vector", weightCol="count", k=num_clusters, maxIter=300, tol=1e-6
    )
    for attempt in range(_MAX_STARTS):
        fit = kmeans.setSeed(SEED + attempt).fit(profile_counts_df)
        if all(fit.summary.clusterSizes):
            yield fit
