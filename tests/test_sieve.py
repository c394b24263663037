import pytest

from roomtally.operators import joins, sieve
from roomtally.operators.cleaning import first_copies, sifted_first_copies
from tests.support import assert_same_rows


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_prefiltered_deduplication_is_exact_even_when_filter_is_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(1_000).selectExpr(
        "id % 700 AS datetime",
        "IF(id % 2 = 0, NULL, 'a') AS src",
        "-id AS place",
        "id AS `a.b`",
    )
    assert_same_rows(sifted_first_copies(df, ["place"]), first_copies(df, ["place"]))


def test_sparse_lookup_join_matches_lookup_join(spark, monkeypatch):
    df = spark.range(500).selectExpr("nullif(id % 100, 3) AS key", "id")
    lookup_df = spark.range(12).selectExpr("nullif(id % 10, 3) AS key", "id AS value")
    expected = joins.lookup_join(df, lookup_df, ["key"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_same_rows(sieve.sparse_lookup_join(df, lookup_df, ["key"]), expected)
