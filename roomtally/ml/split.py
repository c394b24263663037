"""Train/test splitting, either random or by date."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    to_date,
    when,
    xxhash64,
)

from roomtally.functions.times import date_literal
from roomtally.operators.joins import lookup_join
from roomtally.sources.workspace import materialize

TEST_FRACTION = 0.2
SEED = 42

# Row hashes are counted in 2^14 buckets. The bucket containing the cutoff is subdivided the same
# way until it is small enough to sort in a single task.
RANGE_BITS = 14
SORTED_ROWS = 200_000


def random_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `split`: `test` for exactly `ceil(test_fraction * n)` rows per group, else `train`.

    The rows with the lowest hashes of their unique key form the test set, so the result does not
    depend on row order or partitioning. The full rows are not shuffled.
    """
    hashed_df = df.withColumn(
        "_draw", struct(xxhash64(lit(seed), *key_cols).alias("hash"), *key_cols)
    )
    cutoffs = materialize(
        _compute_test_cutoffs(
            hashed_df.select(*by, "_draw"), by, _to_fraction(test_fraction)
        )
    )
    with_cutoff_df = (
        lookup_join(hashed_df, cutoffs, by)
        if by
        else hashed_df.withColumn("_cut", cutoffs.scalar())
    )
    split = expr("IF(_draw <= _cut, 'test', 'train')")
    return with_cutoff_df.withColumn("split", split).drop("_draw", "_cut")


def _compute_test_cutoffs(
    hashes: DataFrame, by: Sequence[str], fraction: Fraction
) -> DataFrame:
    """Return each group's `_cut`, the highest `_draw` value that falls in its test fraction."""
    # `_due` is the number of test rows still needed from a bucket. It is constant within a group,
    # so it also serves as the window partition key when `by` is empty.
    hashes = hashes.withColumn("_due", lit(None).cast("long"))
    group_window = Window.partitionBy(*by, "_due")
    test_size_sql = f"(size * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    for bits in range(RANGE_BITS, 64, RANGE_BITS):
        bucketed_df = hashes.withColumn("_range", shiftright("_draw.hash", 64 - bits))
        cutoff_buckets = materialize(
            materialize(bucketed_df.groupBy(*by, "_range", "_due").count())
            .withColumn("size", F.sum("count").over(group_window))
            .withColumn(
                "below",
                F.sum("count").over(group_window.orderBy("_range")) - col("count"),
            )
            .selectExpr(
                *by,
                "_range",
                "count",
                f"coalesce(_due, {test_size_sql}) - below AS _due",
            )
            .filter("_due BETWEEN 1 AND count")
        )
        hashes = lookup_join(
            bucketed_df.drop("_due"), cutoff_buckets, [*by, "_range"], "inner"
        ).drop("count")
        if cutoff_buckets.filter(col("count") > SORTED_ROWS).isEmpty():
            break
    rank = row_number().over(group_window.orderBy("_draw"))
    return (
        hashes.withColumn("rank", rank)
        .filter("rank = _due")
        .selectExpr(*by, "_draw AS _cut")
    )


def select_test_days(
    days: Iterable[date], test_fraction: float = TEST_FRACTION
) -> list[date]:
    """Return the latest `ceil(test_fraction * n)` of the n dates, in ascending order."""
    sorted_days = sorted(days)
    return sorted_days[
        len(sorted_days) - math.ceil(_to_fraction(test_fraction) * len(sorted_days)) :
    ]


def date_split(df: DataFrame, time_col: str, test_days: Sequence[date]) -> DataFrame:
    """Add `split`: `test` on or after the earliest test day, `train` before it."""
    is_test = to_date(time_col) >= date_literal(min(test_days, default=date.max))
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def _to_fraction(test_fraction: float) -> Fraction:
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    return Fraction(test_fraction).limit_denominator(100_000)
