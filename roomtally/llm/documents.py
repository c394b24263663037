"""Helpers for reading, keying and updating the rows of a documents DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    crc32,
    isnull,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from roomtally.functions.columns import evaluate_once, require_columns

# Ids may be null or duplicated, so results are joined back on both the id and the text hash.
DOC_KEY = ["doc_id", "text_hash"]


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(F.col(col_name), lit("")))


def texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select `doc_id`, any extra columns and the sanitized `text`."""
    require_columns(docs, ["doc_id", "text"])
    aliased_cols = [col.alias(name) for name, col in extra_cols.items()]
    return docs.select(
        F.col("doc_id").cast("long"), *aliased_cols, sanitize_text().alias("text")
    )


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` columns, with all original columns nested in the `row` struct."""
    require_columns(docs, ["doc_id", "text"])
    nested_df = docs.select(F.col("doc_id").cast("long"), struct("*").alias("row"))
    return nested_df.withColumn("text_hash", evaluate_once(xxhash64("row.text")))


def place(*tiebreakers: str) -> Column:
    """Build a sort key that orders keyed rows in corpus order, then by the given columns."""
    return struct(isnull("doc_id").alias("unnumbered"), *DOC_KEY, *tiebreakers)


def unpack_with_text(df: DataFrame) -> DataFrame:
    """Flatten `row`, taking its text from `text` and recomputing `n_chars` where it changed."""
    is_changed = F.col("text") != F.col("row.text")
    updates = {"text": F.col("text"), "n_chars": length("text")}

    def resolve_field(name: str, dtype) -> Column:
        original = F.col("row")[name]
        return (
            when(is_changed, updates[name].cast(dtype)).otherwise(original)
            if name in updates
            else original
        )

    fields = df.schema["row"].dataType
    return df.select(
        *[
            resolve_field(field.name, field.dataType).alias(field.name)
            for field in fields
        ]
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `num_folds` is `fold`. False for null ids."""
    checksum = crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
