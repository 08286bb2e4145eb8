"""Order-defined picks: the first non-null value of a column by an explicit order.

Spark rows have no file order, so "first" is always stated as the minimum of
an ordering key. Nulling the key where the value is null makes the minimum
skip those rows, giving the first *non-null* value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(value: str | Column, order: list[Column], tie_break: bool = True) -> Column:
    """Value of ``value`` at the smallest ``order`` among rows where it is non-null.

    With ``tie_break`` the value itself is the last ordering key, so rows that
    tie on ``order`` but differ in value still give one deterministic answer
    (the smallest in binary order).
    """
    v = F.col(value) if isinstance(value, str) else value
    if tie_break:  # the smallest key holds the value, so nothing else is kept and shuffled per group
        return F.min(F.when(v.isNotNull(), F.struct(*order, v.alias("_value"))))["_value"]
    return F.min_by(v, F.when(v.isNotNull(), F.struct(*order)))
