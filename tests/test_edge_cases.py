"""Null and degenerate inputs: correlations, histograms, WAPE, selection and the gate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import sales_rows
from tillcast.functions.stats import pearson
from tillcast.operators import analysis as an
from tillcast.operators import evaluation as ev
from tillcast.operators import profile as pf
from tillcast.operators.features import add_features
from tillcast.operators.panel import daily_rollup, dense_panel


def test_constant_column_correlation_is_null(spark):
    df = sales_rows(spark, [{"date": dt.date(2025, 1, d), "store_id": "A", "item_id": "x",
                             "units_sold": d, "avg_price": 3.0} for d in range(1, 6)])
    r = an.price_units_correlation(df).first()
    assert r.pairs == 5 and r.correlation is None


def test_constant_column_spread_over_partitions_has_no_correlation(spark):
    df = spark.range(0, 49, 1, 4).select((F.col("id") * 0 + 1.1).alias("x"), F.col("id").cast("double").alias("y"))
    assert df.agg(pearson("x", "y")).first()[0] is None


def test_value_on_a_bin_edge_belongs_to_the_upper_bin(spark):
    df = spark.createDataFrame([(0,), (33,), (55,)], "units_sold long")
    assert [b["bin"] for b in pf.histogram(df).orderBy("bin").collect() if b["count"]] == [1, 31, 50]


def test_instants_of_a_repeated_hour_are_distinct(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.range(2).select(F.timestamp_seconds(F.lit(1762061400) + F.col("id") * 3600).alias("at"))
        assert pf.distinct_counts(df).first().distinct_values == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_one_huge_day_does_not_stop_the_features(spark):
    days = [{"date": dt.date(2025, 1, 1) + dt.timedelta(d), "store_id": "A", "item_id": "x", "avg_price": 1.0,
             "units_sold": 10**9 if d == 3 else 4} for d in range(31)]
    row = add_features(dense_panel(daily_rollup(sales_rows(spark, days)))).where("date = '2025-01-08'").first()
    assert row.rolling_std_7 == pytest.approx((10**9 - 4) / 7**0.5)


def test_histogram_of_constant_units_has_one_bin(spark):
    df = sales_rows(spark, [{"date": dt.date(2025, 1, 1), "store_id": "A", "item_id": "x",
                             "units_sold": 4} for _ in range(3)])
    h = sorted(pf.histogram(df, "units_sold", 50).collect(), key=lambda b: b["bin"])
    assert len(h) == 50
    assert [b["count"] for b in h if b["count"]] == [3]
    assert h[0].lower == 3.5 and h[-1].upper == 4.5


def test_duplicate_rows_with_null_count_once(spark):
    row = {"date": dt.date(2025, 1, 1), "store_id": "A", "item_id": "x", "record_id": 7,
           "weather_condition": None}
    df = sales_rows(spark, [row, row])
    assert pf.duplicate_count(df).first().duplicates == 1


def preds(spark, rows):
    return spark.createDataFrame(rows, "model string, horizon int, actual bigint, prediction double")


def test_wape_is_null_when_actuals_are_zero(spark):
    p = preds(spark, [("m", 1, 0, 2.0), ("m", 1, 0, 1.0)])
    assert ev.wape(p).first().wape is None


def test_selection_tie_goes_to_first_declared_and_gate_passes_on_tie(spark):
    scores = spark.createDataFrame(
        [("naive_lag7", 1, 0.5), ("a", 2, 0.5), ("b", 3, 0.5)], "model string, position int, mean_wape double")
    r = ev.select_best(scores, candidates=scores.where("model != 'naive_lag7'")).first()
    assert r.winner == "a" and r.passed is True


def test_gate_fails_when_model_is_worse(spark):
    scores = spark.createDataFrame(
        [("naive_lag7", 1, 0.4), ("a", 2, 0.6)], "model string, position int, mean_wape double")
    r = ev.select_best(scores, candidates=scores.where("model = 'a'")).first()
    assert r.winner == "a" and r.passed is False


def test_no_finite_candidate_means_no_winner(spark):
    scores = spark.createDataFrame(
        [("naive_lag7", 1, None), ("a", 2, None)], "model string, position int, mean_wape double")
    r = ev.select_best(scores).first()
    assert r.winner is None and r.passed is False
