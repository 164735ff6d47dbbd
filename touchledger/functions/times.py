"""Event-time and arrival-time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    octet_length,
    trunc,
    when,
)

from touchledger.functions.text import parse_integer

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# A hit received more than this many seconds after its event time is late.
MAX_DELAY = HOUR

_YEAR_2100 = 4_102_444_800


def parse_epoch(text: Column) -> Column:
    """Parse epoch seconds using :func:`parse_integer`, with a fast path for ten-digit values."""
    seconds = when(octet_length(text) == 10, text.try_cast("bigint"))
    return when(seconds >= 10**9, seconds).otherwise(parse_integer(text))


def is_dated(hit_time: Column) -> Column:
    """Check that epoch seconds fall in 1970 to 2099, which rules out milliseconds; never null."""
    return hit_time.isNotNull() & (hit_time >= 0) & (hit_time < _YEAR_2100)


def utc_date(hit_time: Column) -> Column:
    """Convert epoch seconds to a UTC date; null if they are outside the valid range."""
    return when(
        is_dated(hit_time), date_from_unix_date(floor(hit_time / DAY).cast("int"))
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to exact epoch seconds, including the fractional part."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )


def arrival_delay(hit_time: Column, received_at: Column) -> Column:
    """Return the delay in seconds between a hit's event time and its arrival.

    The result is negative if the sender's clock ran ahead, and null if the event time is invalid.
    """
    return when(is_dated(hit_time), epoch_seconds(received_at) - hit_time)


def is_late(hit_time: Column, received_at: Column) -> Column:
    """Check whether a hit has a valid event time and a delay over ``MAX_DELAY``; never null."""
    return coalesce(arrival_delay(hit_time, received_at) > MAX_DELAY, lit(False))


def is_timely(hit_time: Column, received_at: Column) -> Column:
    """Check that a hit has a valid event time and is neither late nor future-dated; never null."""
    return coalesce(
        arrival_delay(hit_time, received_at).between(0, MAX_DELAY), lit(False)
    )
