"""Time arithmetic on epoch milliseconds.

All operations use integer arithmetic, support timestamps before 1970, and are independent of
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round `value` down to a multiple of `step`."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column | str, step: Column | int) -> Column:
    """Round `value` up to a multiple of `step`."""
    return -floor_to(F.negative(value), step)


def floor_div(value: Column | str, step: Column | int) -> Column:
    """Divide `value` by `step`, rounding down."""
    return F.call_function("div", floor_to(value, step), F.lit(step))


def next_tick(timestamp_ms: Column | str, slide_ms: Column | int) -> Column:
    """Return the first tick strictly after `timestamp_ms`, which identifies its batch."""
    return floor_to(timestamp_ms, slide_ms) + slide_ms


def utc_date(timestamp_ms: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp_ms`."""
    return F.date_from_unix_date(floor_div(timestamp_ms, DAY_MS).cast("int"))


def midnight_ms(date: dt.date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (date - dt.date(1970, 1, 1)).days * DAY_MS


def format_interval(duration_ms: int) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration_ms} milliseconds"
