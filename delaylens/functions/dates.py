"""Date and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, fmt: str | None = None) -> Column:
    """Text to a timestamp without time zone; missing stays missing.

    Under ANSI mode a malformed value raises instead of silently becoming
    NULL, so bad exports fail loudly.
    """
    c = _col(c)
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed, floored: 23:00 to 01:00 next day is 0, two hours back is -1.

    Integer floor division of the exact microsecond difference, so no
    rounding of doubles is involved.
    """
    d = elapsed_micros(start, end)
    return ((d - F.pmod(d, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def month_of(c: str | Column) -> Column:
    return F.month(_col(c))


def quarter_of(c: str | Column) -> Column:
    return F.quarter(_col(c))


def year_of(c: str | Column) -> Column:
    return F.year(_col(c))


def month_start(c: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")
