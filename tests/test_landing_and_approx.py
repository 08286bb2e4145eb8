"""Validation of delivered lines, redelivery, and the bounds of the approximate reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillcast.plans import approx_jobs
from tillcast.sources import landing
from tillcast.sources.tables import LANDING_SCHEMA

GOOD = {"date": "2025-03-04", "store_id": "ST001", "item_id": "SKU1", "category": "Toys",
        "sub_category": "Plush", "units_sold": "3", "revenue": "9.5", "avg_price": "3.1",
        "footfall": "800", "promotion_type": "no_promotion", "promotion_discount_pct": "0",
        "is_weekend": "0", "is_holiday": "0", "holiday_type": "no_holiday",
        "weather_condition": "Sunny", "temperature_c": "4.5"}


def lines(spark, rows):
    """Delivered lines made up for the test: (file, line, arrival hour, overrides)."""
    out = []
    for file_name, line, hour, over in rows:
        full = {**GOOD, **over}
        out.append((file_name, line, dt.datetime(2025, 3, 10, hour),
                    *[full[f.name] for f in LANDING_SCHEMA.fields[3:]]))
    return spark.createDataFrame(out, LANDING_SCHEMA)


def test_field_rules(spark):
    df = lines(spark, [
        ("f1", 2, 1, {}),
        ("f1", 3, 1, {"units_sold": "12.0", "store_id": " ST002", "holiday_type": "NA"}),
        ("f1", 4, 1, {"date": "2025-02-30"}),
        ("f1", 5, 1, {"date": "04/03/2025"}),
        ("f1", 6, 1, {"units_sold": "three"}),
        ("f1", 7, 1, {"item_id": "None"}),
        ("f1", 8, 1, {"is_weekend": "2"}),
        ("f1", 9, 1, {"revenue": "9.", "temperature_c": "NaN"}),
    ])
    good, bad = landing.split_good_bad(df)
    g = {r.line_number: r for r in good.collect()}
    b = {r.line_number: r.reason for r in bad.collect()}
    assert set(g) == {2, 3, 9}
    assert g[3].units_sold == 12 and g[3].store_id == "ST002" and g[3].holiday_type is None
    assert g[9].revenue == 9.0 and g[9].temperature_c is None
    assert b == {4: "bad_date", 5: "bad_date", 6: "bad_units_sold", 7: "null_key", 8: "bad_is_weekend"}


def test_later_delivery_replaces_earlier(spark):
    df = lines(spark, [
        ("f1", 2, 1, {"units_sold": "1"}), ("f1", 3, 1, {"units_sold": "2"}),
        ("f1", 2, 5, {"units_sold": "7"}),
    ])
    good, bad = landing.split_good_bad(df)
    assert [(r.line_number, r.units_sold) for r in good.collect()] == [(2, 7)]
    assert bad.count() == 0


def test_approx_quantiles_within_rank_bound(spark, mid_dir):
    from tillcast.sources.tables import read_sales
    sales = read_sales(spark, mid_dir).where(F.col("category").isNotNull() & F.col("units_sold").isNotNull())
    approx = {r.category: r for r in approx_jobs.approx_units_quantiles(spark, mid_dir).collect()}
    for cat, r in approx.items():
        vals = sorted(x.units_sold for x in sales.where(F.col("category") == cat).select("units_sold").collect())
        n = len(vals)
        assert r.records == n
        for p, v in zip((0.25, 0.5, 0.75, 0.95, 0.99), (r.p25, r.p50, r.p75, r.p95, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_active_series_within_bound(spark, mid_dir):
    from tillcast.sources.tables import read_sales
    exact = {r.date: r.n for r in read_sales(spark, mid_dir).where(
        "date IS NOT NULL AND store_id IS NOT NULL AND item_id IS NOT NULL").groupBy("date").agg(
        F.count_distinct("store_id", "item_id").alias("n")).collect()}
    got = approx_jobs.approx_active_series_per_day(spark, mid_dir).collect()
    inside = sum(1 for r in got if abs(r.series - exact[r.date]) <= 0.05 * exact[r.date])
    assert len(got) == len(exact) and inside >= 0.95 * len(got)


def test_approx_split_cutoff_rank_and_exact_sizes(spark, odd_dir):
    from tillcast.plans import panel_jobs
    from tillcast.plans.panel_jobs import build_features
    from tillcast.sources.tables import read_sales

    r = panel_jobs.approx_split_cutoff(spark, odd_dir).first()
    ft = build_features(read_sales(spark, odd_dir))
    n = ft.count()
    below = ft.where(F.col("date") < F.lit(r.cutoff_date)).count()
    upto = ft.where(F.col("date") <= F.lit(r.cutoff_date)).count()
    assert below - 0.001 * n <= 0.8 * n <= upto + 0.001 * n
    assert (r.train_rows, r.test_rows) == (upto, n - upto)
