"""Calendar expressions. Months are keyed by their first day so that years never merge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def weekday_name(c) -> Column:
    """English weekday name with a capital first letter ('Monday')."""
    return F.date_format(_col(c), "EEEE")


def weekday_sunday_zero(c) -> Column:
    """Day of week numbered 0 for Sunday to 6 for Saturday."""
    return (F.dayofweek(_col(c)) - 1).cast("int")
