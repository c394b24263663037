"""Device fingerprints: hashes of Wi-Fi frame fields, excluding the possibly randomized address."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, initcap, sha2, substring

from roomtally.functions.columns import FLOATING_TYPES, quoted
from roomtally.functions.text import strip_whitespace

# Wi-Fi frame fields included in the fingerprint, in hash order.
FIELDS = (
    "src_vendor",
    "oui",
    "randomized",
    "ch_freq",
    "seq_num",
    "fcfield",
    "dot11elt",
)
# Channel and sequence number vary between a device's frames, so including them overcounts devices.
STABLE_FIELDS = tuple(name for name in FIELDS if name not in ("ch_freq", "seq_num"))

HEX_DIGITS = 16
EMPTY_FINGERPRINT = hashlib.sha256(b"").hexdigest()[:HEX_DIGITS]


def get_field_strings(
    df: DataFrame, fields: Sequence[str] = FIELDS
) -> dict[str, Column]:
    """Map each field present in `df` (case-insensitive) to the string expression to hash."""
    columns_by_name = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
    present_fields = [field for field in fields if field.lower() in columns_by_name]
    return {
        field: _cast_to_string(*columns_by_name[field.lower()])
        for field in present_fields
    }


def digest(string_cols: Iterable[Column]) -> Column:
    """Return the truncated SHA-256 hex digest of the non-null strings, joined by underscores."""
    return substring(sha2(concat_ws("_", *string_cols), 256), 1, HEX_DIGITS)


def with_fingerprint(df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add a non-null `fingerprint` column. Missing and null fields are omitted from the hash."""
    return df.withColumn("fingerprint", digest(get_field_strings(df, fields).values()))


def _cast_to_string(name: str, dtype: str) -> Column:
    if dtype == "string":
        return strip_whitespace(name)
    value_sql = (
        f"nanvl({quoted(name)}, NULL)" if dtype in FLOATING_TYPES else quoted(name)
    )
    string_col = expr(f"CAST({value_sql} AS STRING)")
    return initcap(string_col) if dtype == "boolean" else string_col
