"""Test that the skew-handling helpers match standard Spark joins, windows and aggregates."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, percentile, spark_partition_id

from roomtally.operators import joins
from roomtally.operators.ordered import (
    quantile,
    with_running_totals,
    compute_value_ranks,
    with_next_row,
)
from roomtally.sources.workspace import create_literal_df
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 200 END AS key"
    return spark.range(6000).selectExpr("id", key_expr, "id % 7 - 3 AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [100, 10**6])
def test_lookup_join_matches_standard_join(spark, skewed, monkeypatch, how, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    lookup_rows = [(key, f"entry {key}") for key in [None, 0, *range(0, 300, 2)]]
    lookup_df = create_literal_df(spark, lookup_rows, "key bigint, name string")
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected = skewed.join(renamed_df, expr("key <=> other AND value <> 1"), how).drop(
        "other"
    )
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], how, "value <> 1"), expected
    )


def test_lookup_join_splits_hot_key_above_broadcast_threshold(
    spark, skewed, monkeypatch, setting
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    setting("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(1).selectExpr(
        "id AS key", "array(array(repeat('x', 2000))) AS wide"
    )
    partition_counts_df = (
        joins.lookup_join(skewed, lookup_df, ["key"], "inner")
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.4


@pytest.mark.parametrize("slices", [None, "id DIV 500"])
def test_running_totals_match_window_sum(skewed, slices):
    window_spec = Window.partitionBy("key")
    total = F.sum("value")
    expected = skewed.select(
        "*", total.over(window_spec.orderBy("id")), total.over(window_spec)
    )
    actual = with_running_totals(
        skewed, ["key"], "id", ["value"], slices and expr(slices)
    )
    assert_same_rows(actual, expected)


def test_next_row_matches_window_lead(skewed):
    next_id = lead("id").over(Window.partitionBy("key").orderBy("id"))
    actual = with_next_row(skewed, ["key"], ["id"], ["id"], expr("id DIV 150"))
    expected = skewed.select("id", next_id)
    assert_same_rows(actual.selectExpr("id", "following.id AS next"), expected)


def test_quantiles_of_continuous_values_are_exact(spark):
    rng = random.Random(3)
    rows = [(size, rng.gauss(0, 1)) for size in (1, 2, 11, 500) for _ in range(size)]
    df = create_literal_df(spark, rows, "key int, x double")
    probabilities = (0.0, 0.1, 0.5, 0.9, 1.0)
    ranks_by_key = compute_value_ranks(df, ["key"], "x").groupBy("key")
    actual = ranks_by_key.agg(
        *[quantile("x", p).alias(f"q{p * 100:.0f}") for p in probabilities]
    )
    assert_same_rows(
        actual, df.groupBy("key").agg(*[percentile("x", p) for p in probabilities])
    )
