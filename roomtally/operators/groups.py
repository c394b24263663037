"""Co-locating each group's rows in one shuffle, for work that would otherwise need several."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roomtally.operators.joins import lookup_join
from roomtally.sources.workspace import materialize


def partition_by_group_size(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into groups that fit in one task and oversized groups (None if there are none).

    The first DataFrame is repartitioned by `keys`, so per-group aggregations and window functions
    need no further shuffle. The second is not repartitioned, and is meant for an algorithm that
    distributes each group across many tasks.
    """
    group_sizes = materialize(df.groupBy(*keys).count())
    total_rows, max_group_size = (
        group_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_rows / rows_per_task))
    if max_group_size <= rows_per_task:
        return df.repartition(num_partitions, *keys), None
    oversized_keys = materialize(
        group_sizes.filter(col("count") > rows_per_task).select(*keys)
    )
    small_groups_df = lookup_join(df, oversized_keys, keys, "left_anti").repartition(
        num_partitions, *keys
    )
    return small_groups_df, lookup_join(df, oversized_keys, keys, "left_semi")
