"""Epoch-millisecond arithmetic and UTC parsing and formatting, regardless of session time zone."""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    try_subtract,
    try_to_timestamp,
    unix_millis,
    when,
    year,
)

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The last millisecond of the year 9999.
MAX_EPOCH_MS = 253_402_300_799_999

# Timestamp formats used by the feeds.
COMPACT_SECOND = "yyyyMMddHHmmss"
COMPACT_MINUTE = "yyyyMMddHHmm"
COMPACT_HOUR = "yyyyMMddHH"
COMPACT_DAY = "yyyyMMdd"
ISO_SECOND = "yyyy-MM-dd HH:mm:ss"
ISO_DAY = "yyyy-MM-dd"
FORMATS = (
    COMPACT_SECOND,
    COMPACT_MINUTE,
    COMPACT_HOUR,
    COMPACT_DAY,
    ISO_SECOND,
    ISO_DAY,
)


def _validate_time_format(time_format: str) -> None:
    if time_format not in FORMATS:
        raise ValueError(f"Unknown time format {time_format!r}; choose from {FORMATS}.")


def _matches_format(text: Column, time_format: str) -> Column:
    pattern = re.sub("[a-zA-Z]", "[0-9]", time_format)
    return text.rlike(rf"\A(?!0000){pattern}\z")


def _format_compact_second(epoch_ms: Column) -> Column:
    """Format non-negative epoch milliseconds as ``COMPACT_SECOND`` in UTC.

    Avoids ``date_format``, which uses the session time zone.
    """
    date = date_from_unix_date(floor(epoch_ms / DAY).cast("int"))
    packed = year(date).cast("bigint")
    time_parts = (
        floor(epoch_ms % period / unit)
        for period, unit in pairwise((DAY, HOUR, MINUTE, SECOND))
    )
    for part in (month(date), dayofmonth(date), *time_parts):
        packed = packed * 100 + part
    return packed.cast("string")


def floor_to(epoch_ms: Column, size_ms: int) -> Column:
    """Round ``epoch_ms`` down to the start of its epoch-aligned window, even before 1970."""
    if size_ms <= 0:
        raise ValueError(f"A period must be positive, not {size_ms} ms.")
    return try_subtract(epoch_ms, pmod(epoch_ms, lit(size_ms)))


def next_tick(epoch_ms: Column, interval_ms: int, offset_ms: int) -> Column:
    """Return the first tick strictly after ``epoch_ms``.

    Ticks occur ``offset_ms`` after each multiple of ``interval_ms``.
    """
    return floor_to(epoch_ms - offset_ms, interval_ms) + (offset_ms + interval_ms)


def format_time(epoch_ms: Column, time_format: str) -> Column:
    """Format a timestamp in one of ``FORMATS``. Returns null outside the years 1970 to 9999."""
    _validate_time_format(time_format)
    digits = _format_compact_second(when(epoch_ms.between(0, MAX_EPOCH_MS), epoch_ms))
    parts = (
        (
            digits.substr(COMPACT_SECOND.index(part) + 1, len(part))
            if part.isalpha()
            else lit(part)
        )
        for part in re.split("([-: ])", time_format)
    )
    return concat(*parts)


def parse_time(text: Column, time_format: str) -> Column:
    """Parse a string in one of ``FORMATS`` to epoch milliseconds.

    Returns null unless the entire string is a valid timestamp in the years 0001 to 9999.
    Out-of-range fields do not roll over.
    """
    _validate_time_format(time_format)
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit(f"{time_format}X"))
    return when(_matches_format(text, time_format), unix_millis(timestamp))


def parse_any_time(text: Column) -> Column:
    """Parse a string in any of ``FORMATS`` to epoch milliseconds, or null if none matches."""
    return coalesce(*(parse_time(text, time_format) for time_format in FORMATS))


def detect_time_format(text: Column) -> Column:
    """Return the format of a string that ``parse_any_time`` accepts. At most one can match."""
    return coalesce(*(when(_matches_format(text, fmt), fmt) for fmt in FORMATS))
