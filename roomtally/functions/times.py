"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Capture timestamps have no time zone. Spark's `date_trunc`, `unix_timestamp` and `timestampdiff`
convert through the session time zone, which shifts values around daylight saving transitions.
These helpers avoid that conversion.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
    window,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_UNITS = {"seconds": SECOND, "minutes": MINUTE, "hours": HOUR, "days": DAY}


def parse_duration(value: str | timedelta) -> timedelta:
    """Parse a positive duration from a timedelta or a string like `10min`, `1H` or `7 minutes`."""
    if isinstance(value, str):
        match = re.fullmatch(r"(\d*)\s*([a-z]+)", value.strip().lower())
        units = [
            unit for name, unit in _UNITS.items() if match and name.startswith(match[2])
        ]
        if not units:
            raise ValueError(
                f"Cannot read {value!r} as seconds, minutes, hours or days"
            )
        value = int(match[1] or 1) * units[0]
    if value <= timedelta(0):
        raise ValueError(f"A length of time must be positive, not {value}")
    return value


def date_literal(value: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports outlier dates before the year 1000."""
    return lit(value.isoformat()).cast("date")


def time_literal(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a string column as `timestamp_ntz`, returning null for invalid or malformed values.

    Unless a Spark datetime pattern is given, the expected format is `YYYY-MM-DD HH:MM:SS`,
    optionally with a `T` separator and up to six fractional digits.
    """
    if pattern is None:
        return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add(
        "MICROSECOND", unix_micros(utc_timestamp), time_literal(_EPOCH)
    )


def window_start(
    time_col: Column | str, duration: timedelta, origin: datetime = _EPOCH
) -> Column:
    """Return the start of each timestamp's tumbling window, with windows aligned to `origin`.

    As with Spark's `window`, rows with a null timestamp are dropped and a projection may contain
    only one window expression.
    """
    size = duration // MICROSECOND
    offset = (origin - _EPOCH) % duration // MICROSECOND
    return window(time_col, f"{size} microseconds", startTime=f"{offset} microseconds")[
        "start"
    ]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_micros(time_col: Column) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return ((time_col - time_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )
