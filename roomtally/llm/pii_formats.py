"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Quantifiers are possessive, and matches start only at the beginning of a character run. This finds
the same matches as the naive patterns, in linear time and constant stack depth on any text length.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from roomtally.llm.expressions import let, prefix_scan


class PiiFormat(NamedTuple):
    """A regex, a validator for its matches, and a cheap prefilter for texts that may match."""

    pattern: str
    is_valid: Callable[[Column], Column]
    may_occur: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (index % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

FORMATS = {
    "email": PiiFormat(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lambda text: text.contains("@"),
    ),
    "ip": PiiFormat(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        lambda text: text.contains("."),
    ),
    "card": PiiFormat(
        "[0-9](?:[ -]?[0-9]){12,}+",
        _is_card,
        isnotnull,
    ),
    "phone": PiiFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        lambda text: text.contains("+"),
    ),
}


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, or null if there are none.

    Each match has its `value`, `start` and `end` offsets in code points, the text `before` and
    `after` it up to the adjacent matches, and the value of the `previous` match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                values[index].alias("value"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
                get(values, index - 1).alias("previous"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, add), build_match)

    def matches_or_null(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches)

    return let(regexp_extract_all(text, lit(pattern), 0), matches_or_null)


def span(kind: str, start: Column, end: Column) -> Column:
    """Build a PII span struct. `start` is the first field, so spans sort by start offset."""
    return struct(start.alias("start"), end.alias("end"), lit(kind).alias("kind"))


def formatted_spans(text: Column) -> Column:
    """Return the spans of valid matches in `FORMATS` order. Invalid matches are not rescanned."""

    def find_spans(kind: str, pii_format: PiiFormat) -> Column:
        valid_matches = F.filter(
            find_matches(text, pii_format.pattern),
            lambda match: pii_format.is_valid(match.value),
        )
        spans = transform(
            valid_matches, lambda match: span(kind, match.start, match.end)
        )
        return coalesce(when(pii_format.may_occur(text), spans), array())

    return concat(
        *[find_spans(kind, pii_format) for kind, pii_format in FORMATS.items()]
    )


def matches_any_format(value: Column) -> Column:
    """Return whether the entire string is a valid match for any format."""
    is_match = lit(False)
    for pii_format in FORMATS.values():
        is_match |= when(
            value.rlike(rf"\A(?:{pii_format.pattern})\z"), pii_format.is_valid(value)
        )
    return is_match.eqNullSafe(True)
