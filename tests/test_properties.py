"""Properties: results ignore row order and partitioning; the past does not see the future."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import ramp
from tillcast.operators import panel as pnl
from tillcast.plans.panel_jobs import build_features
from tillcast.sources.tables import read_sales


def rounded(df):
    """Doubles to 9 decimals: float sums may differ in the last bits with summation order."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_feature_table_ignores_input_partitioning(spark, odd_dir):
    sales = read_sales(spark, odd_dir)
    a = rounded(build_features(sales))
    b = rounded(build_features(sales.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_densify_preserves_total_units(spark, odd_dir):
    rollup = pnl.daily_rollup(read_sales(spark, odd_dir))
    total = rollup.agg(F.sum("units_sold")).first()[0]
    assert pnl.dense_panel(rollup).agg(F.sum("units_sold")).first()[0] == total
    assert pnl.reindex_series(rollup).agg(F.sum("units_sold")).first()[0] == total


def test_changing_later_units_leaves_earlier_features(spark):
    base = ramp(spark, days=60)
    cut = dt.date(2025, 2, 15)
    changed = base.withColumn("units_sold", F.when(F.col("date") > F.lit(cut), F.col("units_sold") * 3)
                              .otherwise(F.col("units_sold")))
    feature_cols = [c for c in build_features(base).columns if not c.startswith("y_t_plus")]
    before = build_features(base).where(F.col("date") <= F.lit(cut)).select(*feature_cols)
    after = build_features(changed).where(F.col("date") <= F.lit(cut)).select(*feature_cols)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
