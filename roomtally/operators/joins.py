"""Lookup joins that handle data skew by broadcasting or salting."""

from __future__ import annotations

import re
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from roomtally.functions.columns import quoted
from roomtally.sources.workspace import materialize

# Broadcast threshold, measured as the size of the values plus a fixed overhead per field.
BROADCAST_BYTES = 32 * 2**20
# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_TASK = 200_000
# Number of rows sampled per `ROWS_PER_TASK` rows to detect hot keys.
_COUNTED_PER_TASK = 100
_FIELD_BYTES = 16
_UNHASHABLE = re.compile(r"\bmap<|\bvariant\b(?!:)")

_table_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using null-safe key equality.

    The lookup table is materialized and its size measured. A small table is broadcast to avoid
    shuffling `df`; otherwise both sides are shuffled and hot keys are salted.
    `how` is `left`, `inner`, `left_semi` or `left_anti`; `where` is an extra SQL join condition.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return _null_safe_join(df, broadcast(lookup_df), keys, how, where)
    return salted_join(df, lookup_df, keys, how, where)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
) -> DataFrame:
    """Run `lookup_join` as a salted sort-merge join, for lookup tables that grow with the input."""
    hot_keys = _estimate_hot_keys(df, keys)
    num_salts = coalesce("_salts", lit(1))
    # Salt with a row hash rather than a random number so partitioning is stable on stage retries.
    hashable_cols = [
        quoted(name) for name, dtype in df.dtypes if not _UNHASHABLE.search(dtype)
    ]
    row_salt = pmod(xxhash64(*hashable_cols), num_salts)
    exploded_salts = explode(sequence(lit(0).cast("long"), num_salts - 1))
    left = (
        _null_safe_join(df, hot_keys, keys, "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    right = (
        _null_safe_join(lookup_df, hot_keys, keys, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return _null_safe_join(
        left, right.hint("merge"), [*keys, "_salt"], how, where
    ).drop("_salt")


def _estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the number of salts per hot key. This affects partitioning only, not the result."""
    sample_fraction = min(1.0, _COUNTED_PER_TASK / ROWS_PER_TASK)
    num_salts = ceil(count("*") / (sample_fraction * ROWS_PER_TASK)).alias("_salts")
    estimates = (
        df.select(*keys).sample(sample_fraction, seed=0).groupBy(*keys).agg(num_salts)
    )
    hot_keys = materialize(estimates.filter("_salts > 1"))
    return broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is at most `BROADCAST_BYTES`."""
    if df not in _table_size_cache:
        row_size_sql = " + ".join(
            _size_in_bytes_sql(quoted(field.name), field.dataType)
            for field in df.schema
        )
        _table_size_cache[df] = df.selectExpr(f"sum({row_size_sql})").first()[0] or 0
    return _table_size_cache[df] <= BROADCAST_BYTES


def _size_in_bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{value}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        element_size_sql = _size_in_bytes_sql("item", kind.elementType)
        content_size_sql = (
            f"aggregate({value}, 0L, (total, item) -> total + {element_size_sql})"
        )
    elif isinstance(kind, StringType | BinaryType):
        content_size_sql = f"octet_length({value})"
    else:
        return f"{_FIELD_BYTES}L"
    return f"{_FIELD_BYTES}L + coalesce({content_size_sql}, 0)"


def _null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: str = "true",
) -> DataFrame:
    key_aliases = {key: f"_matched_{key}" for key in keys}
    key_conditions = [
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    ]
    condition = expr(" AND ".join([*key_conditions, f"({where})"]))
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
