"""Calendar expressions used to label and bucket transactions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first; position + 1 is the weekday number.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def weekday_no(c: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def weekday_name(c: str | Column) -> Column:
    """English day name, such as ``Monday``."""
    return F.date_format(_col(c), "EEEE")


def month_key(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def month_label(c: str | Column) -> Column:
    """Three-letter month and four-digit year, such as ``Jul 2025``."""
    return F.date_format(_col(c), "MMM yyyy")


def month_spine(start: str | Column, end: str | Column) -> Column:
    """Every month start from ``start`` to ``end`` inclusive, exploded."""
    return F.explode(F.sequence(_col(start), _col(end), F.expr("INTERVAL 1 MONTH")))
