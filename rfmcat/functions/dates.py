"""Column expressions for integer ``yyyyMMdd`` date keys.

Order lines carry their day as an integer key.  Keys that are not a real
calendar day (0, 20250230, a seven-digit 2026063, ...) must never reach date
arithmetic, so :func:`key_to_date` yields NULL for them instead of failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_YEAR = 1900
MAX_YEAR = 2099


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_key(key: Column | str, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> Column:
    """True when ``key`` equals y*10000+m*100+d for a real day with y in range.

    NULL keys give False.  Pure integer arithmetic, so it stays inside
    whole-stage code generation.
    """
    k = _col(key)
    y = F.floor(k / 10000).cast("int")
    m = (F.floor(k / 100) % 100).cast("int")
    d = (k % 100).cast("int")
    plausible = (k >= 0) & y.between(min_year, max_year) & m.between(1, 12) & (d >= 1)
    # make_date is only evaluated for a plausible year and month.
    fits_month = F.when(plausible, d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    return F.coalesce(fits_month, F.lit(False))


def key_to_date(key: Column | str) -> Column:
    """The day of a ``yyyyMMdd`` key, NULL for a missing or invalid key."""
    k = _col(key)
    y = F.floor(k / 10000).cast("int")
    m = (F.floor(k / 100) % 100).cast("int")
    d = (k % 100).cast("int")
    return F.when(is_valid_key(k), F.make_date(y, m, d))


def date_to_key(day: Column | str) -> Column:
    """The ``yyyyMMdd`` integer key of a date column."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_of(day: dt.date) -> int:
    """The ``yyyyMMdd`` key of a Python date."""
    return day.year * 10000 + day.month * 100 + day.day


def date_of(key: int) -> dt.date:
    """The Python date of a ``yyyyMMdd`` key."""
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start)


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day of a timestamp,
    independent of the session time zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")


def run_date(as_of: dt.date | None = None) -> Column:
    """The run date as a constant: ``as_of``, or today's date read once on the driver."""
    return F.lit(as_of or dt.date.today())
