"""Column helpers for operators implemented entirely in native Spark expressions."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    decode,
    encode,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    substr,
    transform,
    zeroifnull,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers in O(n log n)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(array) + 1))), array, scan_step
        )

    return let(values.cast("array<int>"), scan)


def encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so that `stretch` can slice it without scanning it."""
    return encode(text, "UTF-32")


def stretch(encoded: Column, start: Column, end: Column | None = None) -> Column:
    """Decode a substring of `encode_utf32` output.

    `start` and `end` are zero-based character offsets. `end` is exclusive and optional.
    """
    sliced = substr(encoded, 4 * start + 1, None if end is None else 4 * (end - start))
    # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), sliced), "UTF-32")
