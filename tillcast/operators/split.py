"""Time split of the feature table at an exact (or approximate) date quantile.

The cutoff is a quantile over rows, not distinct dates. Spark's exact
``percentile`` keeps one counter per distinct day number, which is bounded by
the length of the date span, so it stays cheap at any row count. The cutoff
enters the split as a scalar subquery: one plan, no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.calendar import day_number


def cutoff_frame(features: DataFrame, fraction: float = 0.8) -> DataFrame:
    """One row: cutoff_day, the exact interpolated quantile of day numbers over rows."""
    return features.agg(
        F.percentile(day_number("date"), F.lit(fraction)).alias("cutoff_day"))


def cutoff_value(features: DataFrame, fraction: float = 0.8) -> Column:
    """The cutoff day number as a scalar-subquery column."""
    return cutoff_frame(features, fraction).scalar()


def time_split(features: DataFrame, fraction: float = 0.8,
               gap_days: int = 0) -> tuple[DataFrame, DataFrame]:
    """Train is day number <= cutoff; test is day number > cutoff + gap_days."""
    q = cutoff_value(features, fraction)
    d = day_number("date")
    return features.where(d <= q), features.where(d > q + F.lit(gap_days))


def test_rows(features: DataFrame, fraction: float = 0.8) -> DataFrame:
    return time_split(features, fraction)[1]


def split_summary(features: DataFrame, fraction: float = 0.8) -> DataFrame:
    """cutoff_day, cutoff_date = date of floor(cutoff_day), and the two split sizes."""
    q = cutoff_value(features, fraction)
    d = day_number("date")
    return features.agg(
        F.count(F.when(d <= q, 1)).alias("train_rows"),
        F.count(F.when(d > q, 1)).alias("test_rows"),
    ).select(
        q.alias("cutoff_day"),
        F.date_from_unix_date(F.floor(q).cast("int")).alias("cutoff_date"),
        "train_rows", "test_rows",
    )


def approx_split_summary(features: DataFrame, fraction: float = 0.8,
                         accuracy: int = 10_000) -> DataFrame:
    """Cutoff date from ``percentile_approx`` (rank error about 1/accuracy of rows).

    For tables where even one counter per distinct value is too much; the split
    sizes are still exact counts.
    """
    q = features.agg(F.percentile_approx(day_number("date"), F.lit(fraction),
                                         F.lit(accuracy)).alias("q")).scalar()
    d = day_number("date")
    return features.agg(
        F.count(F.when(d <= q, 1)).alias("train_rows"),
        F.count(F.when(d > q, 1)).alias("test_rows"),
    ).select(F.date_from_unix_date(q.cast("int")).alias("cutoff_date"),
             "train_rows", "test_rows")
