"""Helpers for quoting, validating and evaluating columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

FLOATING_TYPES = ("float", "double")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing all required columns missing from the DataFrame, if any."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since aggregates only skip nulls."""
    return df.withColumns(
        {
            name: F.expr(f"nanvl({quoted(name)}, CAST(NULL AS {dtype}))")
            for name, dtype in df.dtypes
            if dtype in FLOATING_TYPES
        }
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that filtering on its result does not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter, which doubles the work.
    Catalyst does not push the filter through a generator, and this one yields exactly one row.
    """
    return explode(array(expr))
