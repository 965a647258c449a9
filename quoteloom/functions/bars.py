"""Column expressions on daily bars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mid_price(high: Column | str = "high", low: Column | str = "low") -> Column:
    """Midpoint of the day's range; NULL when either end is missing."""
    high = F.col(high) if isinstance(high, str) else high
    low = F.col(low) if isinstance(low, str) else low
    return (high + low) / F.lit(2.0)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (the session is pinned to UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def utc_midnight(day: Column | str) -> Column:
    """A calendar date as the midnight UTC instant the serving table stores."""
    return (F.col(day) if isinstance(day, str) else day).cast("timestamp")


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, for calendar-day window frames."""
    return F.unix_date(F.col(day) if isinstance(day, str) else day)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when values differ, counting NULL against a value as a difference."""
    return ~a.eqNullSafe(b)


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalized_symbol(symbol: Column) -> Column:
    """The vendor's form of a symbol: trimmed of white space and upper-cased."""
    return F.upper(strip_white_space(symbol))
