"""Calendar parts of a date: month, weekday (Monday = 0), ISO week, month edges, cycles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: str | Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(d).cast("int")


def iso_week(d: str | Column) -> Column:
    return F.weekofyear(d).cast("int")


def month_number(d: str | Column) -> Column:
    return F.month(d).cast("int")


def is_month_start(d: str | Column) -> Column:
    return (F.dayofmonth(d) == 1).cast("int")


def is_month_end(d: str | Column) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return (c == F.last_day(c)).cast("int")


def cyclic(x: str | Column, period: int) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*x/period."""
    c = F.col(x) if isinstance(x, str) else x
    angle = F.lit(2 * math.pi) * c / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def day_number(d: str | Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(F.col(d) if isinstance(d, str) else d)
