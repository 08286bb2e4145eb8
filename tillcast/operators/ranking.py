"""Running totals over tables of any size, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.sources.storage import materialize


def with_running_totals(rows: DataFrame, order: list[Column], totals: dict[str, str],
                        group: tuple[str, ...] = ()) -> DataFrame:
    """Add sums of columns over a group's rows up to and including each row.

    ``totals`` maps new column names to the summed columns; ``order`` must put a group's rows in
    one definite order. Rows are stored in sorted ranges, so each range is summed by itself and
    starts from the totals of the ranges before it. Those are at most one row per range and group.
    """
    ranged = materialize(rows.repartitionByRange(*group, *order).withColumn("range_no", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*group, "range_no").agg(
        *[F.sum(c).alias(f"{name}_start") for name, c in totals.items()]).select(
        *group, "range_no",
        *[F.coalesce(F.sum(f"{name}_start").over(earlier), F.lit(0)).alias(f"{name}_start") for name in totals])
    inside = Window.partitionBy(*group, "range_no").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return ranged.join(F.broadcast(starts), [*group, "range_no"]).select(
        *rows.columns,
        *[(F.col(f"{name}_start") + F.sum(c).over(inside)).alias(name) for name, c in totals.items()])
