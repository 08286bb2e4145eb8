"""Complete feature rows from arrays of series against windows over the dense panel."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ramp
from tillcast.config import ForecastConfig
from tillcast.operators import features as feat
from tillcast.operators import panel as pnl
from tillcast.operators import series_arrays
from tillcast.sources.storage import materialize
from tillcast.plans.panel_jobs import build_features


@pytest.mark.parametrize("cfg", [ForecastConfig(), ForecastConfig(lags=(1, 7), windows=(3, 10), promo_window=4)])
def test_rows_equal_those_of_windows_over_every_day(spark, monkeypatch, cfg):
    """Also where a series is cut by the batches it arrives in."""
    monkeypatch.setattr(series_arrays, "DAYS_AT_ONCE", 100)
    sales = ramp(spark, days=60).where("day(date) % 4 > 0 or units_sold < 3").unionByName(ramp(spark, scale=3, item="y")).unionByName(
        ramp(spark, days=20, store="B").withColumn("category", F.lit(None).cast("string")))
    rollup = materialize(pnl.daily_rollup(sales))
    by_windows = feat.drop_incomplete(feat.add_features(pnl.dense_panel(rollup, unsold=False), cfg), cfg)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        made = series_arrays.complete_features(rollup, cfg)
        rows = made.collect()
        some = series_arrays.complete_features(rollup, cfg, ("date", "zero_sales_flag", "promo_flag")).collect()
    finally:
        spark.conf.set(size, before)
    assert made.dtypes == by_windows.dtypes and rows
    assert sorted(map(str, rows)) == sorted(map(str, by_windows.collect()))
    assert sorted(some) == sorted((r.date, r.zero_sales_flag, r.promo_flag) for r in rows)


def test_no_window_runs_over_the_days(spark):
    plan = build_features(ramp(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "stddev" not in plan and "lead(" not in plan
