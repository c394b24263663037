"""Running totals, quantiles and lead values for groups that are too large for one task.

A window function over a whole group sorts that group in a single task. These operators instead
range-partition each group into consecutive slices, process the slices in parallel and combine the
results using one or two summary rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    first,
    floor,
    isnotnull,
    isnull,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from roomtally.sources.workspace import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `running_<value>`, the inclusive cumulative sum, and `total_<value>` for each group.

    `order_col` must be non-null and unique within a group. `slice_by` must be non-decreasing in
    `order_col`; if omitted, Spark's range partitioner picks slices of similar size.
    """
    if slice_by is None:
        df = df.repartitionByRange(*keys, order_col)
        slice_by = spark_partition_id()
    sliced_df = materialize(df.withColumn("_slice", slice_by))

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Each slice gets an offset row with the sums of all preceding slices. Its `order_col` is null,
    # so it sorts first.
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *keys,
            "_slice",
            *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        f"running_{name}": F.sum(name).over(running_window) for name in value_cols
    }
    total_cols = {
        f"total_{name}": first(f"total_{name}").over(running_window)
        for name in value_cols
    }
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(running_cols | total_cols)
        .filter(isnotnull(order_col))
        .select(*df.columns, *running_cols, *total_cols)
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, slice_by: Column | None = None
) -> DataFrame:
    """Return `count`, `running_count` and `total_count` per group and distinct non-null value."""
    counts = df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    return with_running_totals(counts, keys, value_col, ["count"], slice_by)


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate `compute_value_ranks` output to the value at a zero-based sorted position."""
    return F.min(when(col("running_count") > position, col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate `compute_value_ranks` output to an exact quantile, using linear interpolation."""
    position = (col("total_count") - 1) * probability
    lower = value_at(value_col, floor(position))
    upper = value_at(value_col, ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Add `following`, a struct of `value_cols` from the group's next row (null for the last row).

    `order_cols` must be unique within a group, and `slice_by` must be non-decreasing in that order.
    """
    next_row = lead(struct(*value_cols))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_cols)
    sliced_df = materialize(
        df.withColumn("_slice", slice_by).withColumns(
            {
                "following": next_row.over(slice_window),
                "_opens": row_number().over(slice_window) == 1,
            }
        )
    ).withColumn("_closes", isnull("following"))
    # A slice's last row is followed by the next slice's first row, so only boundary rows are needed.
    last_rows_df = (
        sliced_df.filter("_opens OR _closes")
        .withColumn(
            "following", next_row.over(Window.partitionBy(*keys).orderBy(*order_cols))
        )
        .filter("_closes")
    )
    return (
        sliced_df.filter("NOT _closes")
        .unionByName(last_rows_df)
        .drop("_slice", "_opens", "_closes")
    )
