"""Time arithmetic on zone-less (TIMESTAMP_NTZ) trip timestamps.

Everything here is independent of the session time zone: truncation goes
through dates, and differences subtract NTZ values directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600, "DAY": 86400}
WHITE_SPACE = " \t\n\r\f\v"


def trimmed(c: str | Column) -> Column:
    """Text without white space around it, tabs and line ends included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed(unit: str, start: str | Column, end: str | Column) -> Column:
    """Whole elapsed ``unit``s from ``start`` to ``end``, truncated toward zero.

    00:00:50 to 00:01:10 is 0 minutes; 90 seconds backwards is -1 minute.
    NULL when either side is NULL.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("bigint")
    return (seconds / UNIT_SECONDS[unit.upper()]).cast("bigint")


def month_start(c: str | Column) -> Column:
    """First instant of the month of an NTZ timestamp, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(_col(c)), "MM").cast("timestamp_ntz")


def month_start_date(c: str | Column) -> Column:
    """First day of the month of a timestamp or date, as DATE."""
    return F.trunc(F.to_date(_col(c)), "MM")


def day_start(c: str | Column) -> Column:
    """Calendar date of an NTZ timestamp."""
    return F.to_date(_col(c))


def parse_iso_date(c: str | Column) -> Column:
    """Strict ``YYYY-MM-DD`` parse of trimmed text; anything else gives NULL.

    Shape is checked with a pattern first so that ``2025/02/01`` or a
    one-digit month never parse leniently; ``try_to_date`` then rejects
    impossible calendar dates such as ``2025-13-01`` or ``2025-02-30``.
    """
    text = trimmed(c)
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal from a Python date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a window bound given as date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text)


def to_date(value: dt.datetime | dt.date | str) -> dt.date:
    """Normalise a calendar date given as date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(str(value).strip()[:10], "%Y-%m-%d").date()


def months_between_dates(start: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from ``start``'s month to ``last``'s month, inclusive."""
    months = []
    cur = dt.date(start.year, start.month, 1)
    while cur <= last:
        months.append(cur)
        cur = dt.date(cur.year + cur.month // 12, cur.month % 12 + 1, 1)
    return months


def days_touched(start: dt.datetime, end: dt.datetime) -> list[dt.date]:
    """Calendar dates holding some instant of the half-open window [start, end)."""
    if end <= start:
        return []
    last = (end - dt.timedelta(microseconds=1)).date()
    out, cur = [], start.date()
    while cur <= last:
        out.append(cur)
        cur += dt.timedelta(days=1)
    return out


def widen_to_months(start: dt.datetime, end: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Smallest whole-month window covering [start, end)."""
    first = dt.datetime(start.year, start.month, 1)
    last = end - dt.timedelta(microseconds=1)
    after = dt.datetime(last.year + last.month // 12, last.month % 12 + 1, 1)
    return first, after
