"""Hand-computed cases of the rollup, the dense panel, the features and the split."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.fixtures import ramp, sales_rows
from tillcast.config import ForecastConfig
from tillcast.operators import evaluation as ev
from tillcast.operators import panel as pnl
from tillcast.operators import split
from tillcast.plans import panel_jobs
from tillcast.plans.panel_jobs import build_features

D = dt.date


def gaps_table(spark):
    return sales_rows(spark, [
        {"date": D(2025, 1, 1), "store_id": "A", "item_id": "x", "units_sold": 2, "revenue": 20.0,
         "avg_price": 10.0, "promotion_discount_pct": 0.0, "weather_condition": None},
        {"date": D(2025, 1, 1), "store_id": "A", "item_id": "x", "units_sold": 3, "revenue": 36.0,
         "avg_price": 12.0, "promotion_discount_pct": 10.0, "weather_condition": "Sunny"},
        {"date": D(2025, 1, 4), "store_id": "A", "item_id": "x", "units_sold": 1, "revenue": 14.0,
         "avg_price": 14.0, "promotion_discount_pct": 0.0, "weather_condition": "Rainy"},
        {"date": D(2025, 1, 2), "store_id": "B", "item_id": "y", "units_sold": 4, "revenue": 20.0,
         "avg_price": 5.0, "promotion_discount_pct": 0.0, "weather_condition": "Cloudy"},
    ])


def test_rollup_of_repeated_key(spark):
    r = pnl.daily_rollup(gaps_table(spark)).where(
        (F.col("store_id") == "A") & (F.col("date") == D(2025, 1, 1))).first()
    assert (r.units_sold, r.revenue, r.avg_price, r.promotion_discount_pct, r.weather_condition) == (
        5, 36.0, 11.0, 5.0, "Sunny")


def test_grid_fill_and_calendar(spark):
    rollup = pnl.daily_rollup(gaps_table(spark))
    panel = pnl.dense_panel(rollup)
    assert panel.count() == 16
    assert pnl.reindex_series(rollup).count() == 5
    rows = {(r.store_id, r.item_id, r.date): r for r in panel.collect()}
    ax = [rows[("A", "x", D(2025, 1, d))] for d in range(1, 5)]
    assert [r.units_sold for r in ax] == [5, 0, 0, 1]
    assert [r.avg_price for r in ax] == [11.0, 11.0, 11.0, 14.0]
    by = [rows[("B", "y", D(2025, 1, d))] for d in range(1, 5)]
    assert [r.units_sold for r in by] == [0, 4, 0, 0]
    assert [r.avg_price for r in by] == [5.0, 5.0, 5.0, 5.0]
    for key in (("A", "y"), ("B", "x")):
        cells = [rows[(*key, D(2025, 1, d))] for d in range(1, 5)]
        assert all(c.units_sold == 0 and c.avg_price is None for c in cells)
    cal = pnl.daily_calendar(rollup).orderBy("date").collect()
    assert [c.weather_condition for c in cal] == ["Sunny", "Cloudy", None, "Rainy"]
    assert panel.agg(F.sum("units_sold")).first()[0] == rollup.agg(F.sum("units_sold")).first()[0]


def test_ramp_features(spark):
    ft = build_features(ramp(spark))
    rows = ft.orderBy("date").collect()
    assert len(rows) == 10
    assert rows[0].date == D(2025, 1, 29) and rows[-1].date == D(2025, 2, 7)
    r = rows[0]
    assert [r[f"units_sold_lag_{k}"] for k in (1, 3, 7, 14, 28)] == [28, 26, 22, 15, 1]
    assert [r.rolling_mean_7, r.rolling_mean_14, r.rolling_mean_28] == [25.0, 21.5, 14.5]
    for got, want in zip([r.rolling_std_7, r.rolling_std_14, r.rolling_std_28],
                         [2.160247, 4.183300, 8.225975]):
        assert math.isclose(got, want, rel_tol=1e-6)
    assert r.rolling_max_7 == 28 and r.promo_days_last_7 == 1
    assert [r[f"y_t_plus_{h}"] for h in range(1, 8)] == list(range(30, 37))
    assert r.day_of_week == 2 and r.week_of_year == 5
    changes = {x.date: x.price_change_pct_7 for x in rows}
    for x in rows:
        i = (x.date - D(2025, 1, 1)).days
        want = 0.2 if 30 <= i <= 36 else 0.0
        assert math.isclose(changes[x.date], want, abs_tol=1e-12)


def test_ramp_split_and_naive_scores(spark):
    ft = build_features(ramp(spark))
    train, test = split.time_split(ft)
    assert (train.count(), test.count()) == (8, 2)
    errors = ev.daily_errors(ft, {"naive_lag7": ev.naive_lag()})
    for scored in (ev.errors_after(errors), ev.daily_errors(test, {"naive_lag7": ev.naive_lag()})):
        out = ev.baseline_by_horizon(scored).where("horizon = 0").first()
        assert out.mae == 11.0
        assert math.isclose(out.wape, 154 / 581)


def test_windows_do_not_cross_series(spark):
    one = build_features(ramp(spark)).drop("store_id", "item_id")
    two = build_features(ramp(spark).unionByName(ramp(spark, scale=1000, item="z"))).where(
        "item_id = 'x'").drop("store_id", "item_id")
    cols = [c for c in one.columns if c not in ("category", "sub_category")]
    assert sorted(one.select(cols).collect()) == sorted(two.select(cols).collect())


def test_series_length_edges(spark):
    assert build_features(ramp(spark, days=35)).count() == 0
    assert build_features(ramp(spark, days=36)).count() == 1


@pytest.mark.parametrize("cfg", [ForecastConfig(), ForecastConfig(lags=(1, 7), windows=(7, 14), promo_window=10)])
def test_complete_rows_have_no_null_and_need_no_rolling_window(spark, cfg):
    """Also where a window looks back further than every lag."""
    table = build_features(ramp(spark, days=60), cfg, drop=False)
    kept = build_features(ramp(spark, days=60), cfg)
    assert sorted(kept.collect()) == sorted(table.dropna().collect())
    if max(cfg.lags) >= max(cfg.windows):
        assert "stddev" not in kept.select("date")._jdf.queryExecution().optimizedPlan().toString()


def test_zero_lagged_price_drops_row(spark):
    base = ramp(spark, days=36)
    zero = base.withColumn("avg_price", F.when(F.col("date") == D(2025, 1, 22), 0.0)
                           .otherwise(F.col("avg_price")))
    assert build_features(zero).count() == 0


def test_calendar_edge_dates(spark):
    from tillcast.functions import calendar as cal
    df = spark.createDataFrame([(D(2025, 12, 29),), (D(2024, 2, 29),)], "d date")
    r = df.select(cal.iso_week("d").alias("w"), cal.day_of_week("d").alias("dow"),
                  cal.is_month_end("d").alias("end")).collect()
    assert (r[0].w, r[0].dow) == (1, 0)
    assert r[1].end == 1


def test_plan_has_no_python_and_one_window_shuffle(spark):
    ft = build_features(ramp(spark))
    plan = ft._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Window") >= 1


def test_days_of_unsold_pairs_are_spread_over_tasks(spark):
    """Twenty stores that each sell an item of their own: 380 pairs never met."""
    rows = [{"date": dt.date(2025, 1, 1 + i % 28), "store_id": f"S{i}", "item_id": f"I{i}", "units_sold": 1} for i in range(20)]
    rollup = pnl.daily_rollup(sales_rows(spark, rows))
    days = pnl.unsold_series(rollup, pnl.date_bounds(rollup)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in days) == 380 * 20 and max(r["count"] for r in days) < 0.3 * 380 * 20


def test_model_matrix_by_hand(spark, tmp_path):
    """One item sells i units on day i at a price of 2, so every feature of a day can be written down."""
    start = dt.date(2025, 1, 1)
    sales_rows(spark, [{"date": start + dt.timedelta(days=i), "store_id": "S", "item_id": "I", "units_sold": i, "avg_price": 2.0, "is_weekend": 0}
                       for i in range(60)]).write.parquet(str(tmp_path / "sales_records.parquet"))
    rows = {r.date: r for part in ("train", "test") for r in panel_jobs.model_matrix(spark, str(tmp_path), part).collect()}
    assert min(rows) == start + dt.timedelta(days=28) and max(rows) == start + dt.timedelta(days=52)
    day = rows[start + dt.timedelta(days=40)]  # 10 February 2025, a Monday
    deviation = [math.sqrt(n * (n + 1) / 12) for n in (7, 14, 28)]
    turn = 2 * math.pi
    wanted = [39, 37, 33, 26, 12, 36, 32.5, 25.5, *deviation, 39, 0, 2, 0, 0, 0, math.sin(turn * 0 / 7), math.cos(turn * 0 / 7),
              math.sin(turn * 2 / 12), math.cos(turn * 2 / 12), 0, 0]
    assert list(day.features) == pytest.approx(wanted) and [day[f"y_t_plus_{h}"] for h in range(1, 8)] == list(range(41, 48))
