"""Sunday-based weeks used by the weekly reports.

Weeks start on Sunday.  The week number follows the US convention: week 1
is the week that holds 1 January, so a Sunday-start week is numbered by the
day of year of its Saturday: ``(dayofyear(saturday) - 1) div 7 + 1``.  That
gives 2016-12-31 week 53 of 2016, 2017-01-01 week 1 and 2017-12-31 week 1
(its Saturday falls in 2018) while the label keeps the calendar year of the
date itself.  ``weekofyear`` is ISO and cannot be used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sunday_on_or_before(d: Column | str) -> Column:
    """The Sunday on or before a date (``dayofweek`` is 1 on Sunday)."""
    day = F.to_date(_c(d))
    return F.date_sub(day, F.dayofweek(day) - 1)


def sunday_on_or_after(d: Column | str) -> Column:
    """The Sunday on or after a date."""
    return F.next_day(F.date_sub(F.to_date(_c(d)), 1), "Sun")


def sunday_after(d: Column | str) -> Column:
    """The first Sunday strictly after a date."""
    return F.next_day(F.to_date(_c(d)), "Sun")


def us_week_number(d: Column | str) -> Column:
    """Sunday-start week number; week 1 holds 1 January of its Saturday's year."""
    saturday = F.date_add(sunday_on_or_before(d), 6)
    return (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int")
