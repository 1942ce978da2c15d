"""Date keys, month arithmetic and strict date parsing."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MANILA = "Asia/Manila"


def date_key(col: Column | str) -> Column:
    """A date as its ``yyyyMMdd`` integer key (20251231)."""
    d = F.col(col) if isinstance(col, str) else col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def as_date(value: dt.date | str | None) -> dt.date:
    """Parse a run date; ``None`` means today in Manila, where the business runs."""
    if value is None:
        from zoneinfo import ZoneInfo
        return dt.datetime.now(ZoneInfo(MANILA)).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def previous_month(as_of: dt.date | str | None) -> tuple[dt.date, dt.date, str]:
    """First day, last day and ``Month_Year`` label of the month before ``as_of``.

    Both the month name and the year come from that month, so a January run
    is labelled with December of the previous year.
    """
    day = as_date(as_of)
    year, month = (day.year - 1, 12) if day.month == 1 else (day.year, day.month - 1)
    return month_bounds(year, month)


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date, str]:
    first = dt.date(year, month, 1)
    last = dt.date(year, month, calendar.monthrange(year, month)[1])
    return first, last, f"{calendar.month_name[month]}_{year}"


def strict_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL for anything else, never an error."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def minute_timestamp(col: Column | str) -> Column:
    """``yyyy-MM-dd'T'HH:mm`` text as a local timestamp; NULL when malformed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm")))
