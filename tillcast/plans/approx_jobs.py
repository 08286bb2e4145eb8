"""Approximate reports for tables too large for exact distinct counts or quantiles.

Sketches keep a fixed-size state per group (GK summaries for quantiles,
HyperLogLog++ for distinct counts), merged map-side before the shuffle, so
memory does not grow with the group's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.tables import read_sales

QUANTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


def approx_units_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and tail percentiles of units per record for each category.

    ``accuracy`` 1000 bounds the rank error by about 0.1% of a category's rows.
    """
    rows = read_sales(spark, data_dir).where(
        F.col("category").isNotNull() & F.col("units_sold").isNotNull())
    q = F.percentile_approx("units_sold", list(QUANTILES), accuracy)
    out = rows.groupBy("category").agg(F.count("*").alias("records"), q.alias("q"))
    names = ["p25", "p50", "p75", "p95", "p99"]
    return out.select("category", "records",
                      *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def approx_active_series_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct store-item pairs with a record on each day; exact record counts."""
    rows = read_sales(spark, data_dir).where(
        F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("item_id").isNotNull())
    return rows.groupBy("date").agg(
        F.count("*").alias("records"),
        F.approx_count_distinct(F.struct("store_id", "item_id"), rsd).alias("series"))
