"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, expr, lit, when

from roomtally.functions.columns import quoted

# All Unicode whitespace (the highest code point is U+3000), plus the separators U+001C to U+001F.
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip_whitespace(col_name: str) -> Column:
    """Strip leading and trailing whitespace from a string column.

    Trimming a character set is slow, so a fast path checks the first and last bytes and skips the
    trim when both are visible ASCII, which is true of nearly all values.
    """
    col_sql = quoted(col_name)
    is_trimmed = expr(
        f"{col_sql} BETWEEN '!' AND '~' AND substr(CAST({col_sql} AS BINARY), -1) BETWEEN X'21' AND X'7E'"
    )
    return coalesce(when(is_trimmed, expr(col_sql)), btrim(col_sql, lit(WHITESPACE)))
