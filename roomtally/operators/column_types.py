"""Type inference for the columns of capture files.

A reader that infers types parses `2412` as `2412.0` if the column has even one missing value, which
changes any fingerprint derived from that text. This module finds the files where that can happen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from roomtally.functions.delimited import TRUTH_VALUE, typed_field
from roomtally.operators.joins import lookup_join
from roomtally.sources.captures import CsvFiles
from roomtally.sources.workspace import materialize

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_FLOAT_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def infer_types(csv_files: CsvFiles) -> DataFrame:
    """Return `n_values`, `n_missing`, `file_type` and `folder_type` per file and named column.

    The inferred type is the first of `empty`, `boolean`, `integer`, `float` and `text` that matches
    all values. Integer columns must fit in 64 bits and have no missing values. For `folder_type`,
    a file that lacks the column contributes one missing value per record.
    """
    value = typed_field(col("field"), "string")
    type_checks = {
        "boolean": value.rlike(TRUTH_VALUE),
        "integer": isnull(value)
        | value.rlike(_INTEGER_PATTERN) & isnotnull(value.try_cast("bigint")),
        "float": value.rlike(_FLOAT_PATTERN),
    }
    position_stats = materialize(
        csv_files.split()
        .select("file_name", posexplode("fields").alias("place", "field"))
        .groupBy("file_name", "place")
        .agg(
            count("*").alias("lines"),
            count(value).alias("n_values"),
            *[
                bool_and(check).alias(type_name)
                for type_name, check in type_checks.items()
            ],
        )
    )
    # Every record has a field at position 0, so its count is the file's record count.
    record_counts = position_stats.filter("place = 0").selectExpr(
        "file_name", "lines AS records"
    )
    column_stats = materialize(
        csv_files.headers()
        .select("file_name", posexplode("names").alias("place", "column_name"))
        .filter("column_name <> ''")
        .groupBy("file_name", "column_name")
        .agg(F.min("place").alias("place"))
        .join(position_stats, ["file_name", "place"], "left")
        .join(record_counts, "file_name", "left")
        .fillna(0)
    )
    total_records = lit(record_counts.agg(F.sum("records")).first()[0] or 0)
    folder_types = (
        column_stats.groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            *[bool_and(type_name).alias(type_name) for type_name in type_checks],
        )
        .select("column_name", _narrowest_type(total_records).alias("folder_type"))
    )
    return lookup_join(column_stats, folder_types, ["column_name"]).select(
        "file_name",
        "column_name",
        "n_values",
        expr("records - n_values AS n_missing"),
        _narrowest_type(col("records")).alias("file_type"),
        "folder_type",
    )


def _narrowest_type(record_count: Column) -> Column:
    return (
        when(col("n_values") == 0, "empty")
        .when(col("boolean"), "boolean")
        .when(col("integer") & (col("n_values") == record_count), "integer")
        .when(col("float"), "float")
        .otherwise("text")
    )
