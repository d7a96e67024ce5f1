"""Date parsing and date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from starforge.functions.text import _col


def int_date_is_malformed(c: Column | str) -> Column:
    """True when a non-NULL ``yyyyMMdd`` integer is not positive or not 8 digits long."""
    c = _col(c)
    return c.isNotNull() & ((c <= 0) | (F.length(c.cast("string")) != 8))


def parse_int_date(c: Column | str, strict: bool = False) -> Column:
    """A ``yyyyMMdd`` integer as a date.

    NULL, 0 and values whose text is not exactly eight characters give NULL.
    An eight-digit impossible date (30 February) gives NULL, or raises when
    ``strict`` is set.  The date is built arithmetically from its digits,
    with the day checked against the month's length, which avoids a text
    round trip and a date-format parser per value.
    """
    c = _col(c)
    if strict:
        text = c.cast("string")
        return F.when((c != 0) & (F.length(text) == 8), F.to_date(text, "yyyyMMdd"))
    year = F.call_function("div", c, F.lit(10000)).cast("int")
    month = (F.call_function("div", c, F.lit(100)) % 100).cast("int")
    day = (c % 100).cast("int")
    eight_digits = (c >= 10000000) & (c <= 99999999)
    valid = (eight_digits & month.between(1, 12) & (day >= 1)
             & (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))))
    return F.when(valid, F.make_date(year, month, day))


def timestamp_to_date(c: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return _col(c).cast("date")


def null_future_date(c: Column | str, as_of: dt.datetime) -> Column:
    """The date, or NULL when it lies after the ``as_of`` day."""
    c = _col(c)
    return F.when(c <= F.lit(as_of.date()), c)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Whole years completed from ``start`` to ``end`` (an age)."""
    start, end = _col(start), _col(end)
    before_anniversary = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return (F.year(end) - F.year(start) - F.when(before_anniversary, 1).otherwise(0)).cast("int")
