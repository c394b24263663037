"""Bloom filter pre-filtering, so that joins and deduplication shuffle only candidate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from roomtally.functions.columns import quoted
from roomtally.operators.joins import fits_broadcast, lookup_join
from roomtally.sources.workspace import materialize

# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 6%.
WORDS = 2**20


class BloomFilter:
    """A Bloom filter of keys, broadcast as a table of bounded size.

    It has false positives but no false negatives. Candidate rows still go through exact matching,
    so a saturated filter costs time but never changes a result. Null keys compare equal, and the
    key columns must have the same types wherever the filter is used.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], *, repeated: bool = False
    ) -> None:
        """Build the filter from all keys, or only duplicates if `repeated`. Only hashes are shuffled."""
        self._hash = xxhash64(*map(quoted, keys)).alias("_hash")
        hashes_df = df.select(self._hash)
        if repeated:
            hashes_df = hashes_df.groupBy("_hash").count().filter("count > 1")
        words_df = hashes_df.groupBy(_word().alias("_word")).agg(
            bit_or(_bits()).alias("_bits")
        )
        self._words = broadcast(materialize(words_df))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows whose key might be in the filter and rows whose key is definitely not."""
        joined_df = df.select("*", self._hash).join(
            self._words, _word() == col("_word"), "left"
        )
        might_contain = col("_bits").bitwiseAND(_bits()).eqNullSafe(_bits())
        columns = [quoted(name) for name in df.columns]
        return joined_df.filter(might_contain).select(columns), joined_df.filter(
            ~might_contain
        ).select(columns)


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    unshuffled_col: str | None = None,
) -> DataFrame:
    """Run a left `lookup_join` where few rows match, shuffling only the candidate rows.

    If `unshuffled_col` is given and any rows skip the shuffle, a column of that name is added and
    set to true for those rows.
    """
    lookup_df, flag_cols = materialize(lookup_df), (
        [lit(True).alias(unshuffled_col)] if unshuffled_col else []
    )
    if fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, keys).select("*", *flag_cols)
    key_types_match = all(
        df.schema[key].dataType == lookup_df.schema[key].dataType for key in keys
    )
    if not key_types_match:
        return lookup_join(df, lookup_df, keys)
    candidates_df, unmatched_df = BloomFilter(lookup_df, keys).split(df)
    flagged_df = unmatched_df.select("*", *flag_cols)
    return lookup_join(candidates_df, lookup_df, keys).unionByName(
        flagged_df, allowMissingColumns=True
    )


def _word() -> Column:
    return pmod("_hash", WORDS)


def _bits() -> Column:
    bit_positions = (f"int(shiftright(_hash, {shift}) & 63)" for shift in (40, 46, 52))
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
