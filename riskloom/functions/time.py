"""UTC calendar parts of an instant, independent of the session time zone.

The parts are computed from ``unix_micros`` with integer arithmetic, so a
session in any time zone gets the same hours, days and recencies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

#: Full English weekday names, Monday first (ISO order).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def floor_div(x: Column, d: int) -> Column:
    """Integer floor division that also holds for instants before 1970."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_date(ts) -> Column:
    return F.date_from_unix_date(floor_div(utc_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    return F.floor(F.pmod(utc_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_month(ts) -> Column:
    return F.month(utc_date(ts))


def utc_month_start(ts) -> Column:
    """The first day of the UTC month, as a date."""
    return F.trunc(utc_date(ts), "month").cast("date")


def day_start(day) -> Column:
    """The instant at which a date begins in UTC."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def utc_weekday_name(ts) -> Column:
    return F.date_format(utc_date(ts), "EEEE")


def utc_weekday_pos(ts) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(utc_date(ts)) + F.lit(1)).cast("int")


def utc_hour_start(ts) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(floor_div(utc_micros(ts), MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def plus_hours(ts, hours: int) -> Column:
    return F.timestamp_micros(utc_micros(ts) + F.lit(hours * MICROS_PER_HOUR))


def whole_days_between(earlier, later) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later``.

    Elapsed time, not calendar days: 37 hours across two midnights is 1.
    Exact decimal division, with each side referenced once (a scalar
    subquery on either side is then evaluated once).
    """
    diff = (utc_micros(later) - utc_micros(earlier)).cast("decimal(20,0)")
    return F.floor(diff / F.lit(MICROS_PER_DAY).cast("decimal(20,0)")).cast("long")
