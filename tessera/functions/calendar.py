"""Calendar expressions for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The ``yyyyMMdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def monday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Monday, 0 to 53.

    Days before the year's first Monday are week 0 (the ``%W`` convention).  This is
    not the ISO week that ``weekofyear`` returns.
    """
    # weekday(): Monday = 0 ... Sunday = 6
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def day_name(d: Column) -> Column:
    """Full English weekday name, such as 'Monday'."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(d, "MMMM")
