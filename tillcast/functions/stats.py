"""Aggregate expressions that stay null instead of failing on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null (not an error) for fewer than two pairs or a constant column.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc.cast("double"))
    ys = F.when(both, yc.cast("double"))
    # merged variances of a constant column may differ from 0 by rounding
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varies, F.try_divide(F.covar_samp(xs, ys), F.sqrt(F.var_samp(xs) * F.var_samp(ys))))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def wape(actual: str | Column, prediction: str | Column) -> Column:
    """Sum of absolute errors over sum of actuals; null when the actuals sum to 0."""
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return ratio(F.sum(F.abs(a - p)), F.sum(a))
