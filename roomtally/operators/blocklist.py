"""Blocklist filtering for devices unrelated to occupancy, such as the site's own computers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from roomtally.operators.joins import lookup_join

# A collection of MAC addresses, or a DataFrame with the addresses in its first column.
Blocklist = Collection[str] | DataFrame

# A DataFrame with up to this many rows is inlined as an `isin` filter; a larger one is joined.
MAX_INLINE_ADDRESSES = 1_000


def inline_blocklist(blocklist: Blocklist) -> Blocklist:
    """Collect a small blocklist DataFrame into a set to avoid rereading it on every use."""
    if not isinstance(blocklist, DataFrame):
        return blocklist
    head = blocklist.take(MAX_INLINE_ADDRESSES + 1)
    return (
        blocklist
        if len(head) > MAX_INLINE_ADDRESSES
        else {row[0] for row in head} - {None}
    )


def flag_blocked(
    df: DataFrame, blocklist: Blocklist, flag_col: str = "is_blocked"
) -> DataFrame:
    """Flag rows with a blocklisted `src`. Matching is case-sensitive and nulls never match."""
    if isinstance(blocklist, str):
        raise TypeError(
            "A blocklist is a collection or a table of addresses, not one text"
        )
    blocklist = inline_blocklist(blocklist)
    if isinstance(blocklist, DataFrame):
        addresses = blocklist.select(
            blocklist[0].alias("src"), lit(True).alias(flag_col)
        )
        df = lookup_join(df, addresses.dropna().distinct(), ["src"])
        is_blocked = col(flag_col)
    else:
        is_blocked = col("src").isin(sorted(blocklist))
    return df.withColumn(flag_col, coalesce(is_blocked, lit(False)))


def drop_blocked(df: DataFrame, blocklist: Blocklist) -> DataFrame:
    """Drop rows with a blocklisted `src`."""
    return (
        flag_blocked(df, blocklist, "_blocked").filter("NOT _blocked").drop("_blocked")
    )
