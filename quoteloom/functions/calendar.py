"""Local clocks, high-water marks and pending days.

A refresh run's "today" is the wall-clock date of its instant in a named
zone; the days it must fetch run from the day after the stored mark through
today.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


# Entries of the zone database that are not zone names Spark can use.
_NOT_ZONES = {"Factory", "localtime", "posixrules"}
# Zone names that Spark knows by another name only.
_ALIASES = {"ROC": "Asia/Taipei"}


@lru_cache(maxsize=1)
def known_zones() -> tuple[str, ...]:
    """IANA zone names (case-sensitive), about 600: a fixed, bounded list."""
    names = zoneinfo.available_timezones() - _NOT_ZONES
    return tuple(sorted(z for z in names if not z.startswith(("posix/", "right/"))))


def is_known_zone(zone: Column) -> Column:
    """True when ``zone`` is exactly an IANA zone name."""
    return zone.isin(list(known_zones()))


def check_zone(zone: str) -> str:
    if zone not in known_zones():
        raise ValueError(f"unknown time zone {zone!r}; give an IANA zone name such as 'UTC'")
    return zone


def local_clock(instant: Column, zone: Column | str) -> Column:
    """Wall-clock time of a UTC instant in ``zone``, cut to whole seconds (TIMESTAMP_NTZ)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    for alias, name in _ALIASES.items():
        z = F.when(z == alias, F.lit(name)).otherwise(z)
    return F.date_trunc("second", F.from_utc_timestamp(instant, z)).cast("timestamp_ntz")


def local_today(instant: Column, zone: Column | str) -> Column:
    return F.to_date(local_clock(instant, zone))


def local_date(as_of: dt.datetime, zone: str) -> dt.date:
    """The wall-clock date of ``as_of`` in ``zone``, for run parameters."""
    check_zone(zone)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(zoneinfo.ZoneInfo(zone)).date()


def iso_text(day: Column) -> Column:
    """A date as yyyy-MM-dd text, the form vendor series keys use."""
    return F.date_format(day, "yyyy-MM-dd")


def refresh_verdict(gap_days: Column, max_days: Column | int) -> Column:
    """'pending' for 1 <= gap <= max_days, 'gap_too_large' beyond it, else 'up_to_date'."""
    limit = F.lit(max_days) if isinstance(max_days, int) else max_days
    return (
        F.when(gap_days.between(F.lit(1), limit), F.lit("pending"))
        .when(gap_days > limit, F.lit("gap_too_large"))
        .otherwise(F.lit("up_to_date"))
    )


def pending_days(mark: Column, today: Column, pending: Column) -> Column:
    """Array of days mark+1 .. today when ``pending``, else empty.

    ``sequence`` would count backwards when mark >= today, hence the guard.
    """
    return F.when(pending, F.sequence(F.date_add(mark, 1), today)).otherwise(F.array().cast("array<date>"))
