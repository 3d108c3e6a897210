"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

These expressions do not use the session time zone, so daylight saving time never affects them.
"""

from __future__ import annotations

SUNDAY, SATURDAY = 1, 7


def wall_clock_seconds(timestamp: str) -> str:
    """Return the whole wall-clock seconds since 1970-01-01."""
    return f"to_unix_timestamp({timestamp})"


def minutes_between(start: str, end: str) -> str:
    """Return the minutes from ``start`` to ``end``, after truncating both to whole seconds."""
    return f"(({wall_clock_seconds(end)} - {wall_clock_seconds(start)}) / 60)"


def is_weekend(timestamp: str) -> str:
    """Return a predicate that is true on Saturdays and Sundays."""
    return f"dayofweek({timestamp}) IN ({SUNDAY}, {SATURDAY})"


def in_year(timestamp: str, year: int) -> str:
    """Return a range predicate for the year, which supports Parquet pushdown, unlike ``year()``."""
    return (
        f"{timestamp} >= TIMESTAMP_NTZ'{year:04d}-01-01 00:00:00' "
        f"AND {timestamp} < TIMESTAMP_NTZ'{year + 1:04d}-01-01 00:00:00'"
    )
