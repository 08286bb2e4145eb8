"""Planning and cleaning jobs against DuckDB, and forecasts from the week's pattern against a plain loop."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.fixtures import sales_rows
from tests.oracle import assert_same
from tillcast.operators import demand, panel
from tillcast.operators import quality as qa
from tillcast.plans import planning_jobs as plans
from tillcast.plans import quality_jobs as qj
from tillcast.sources.storage import materialize

MONDAY = dt.date(2025, 1, 6)


@pytest.mark.parametrize("job,sql", [
    (qj.clean_sales_history, qj.CLEAN_SALES_HISTORY_SQL),
    (qj.unusual_sales_records, qj.UNUSUAL_SALES_RECORDS_SQL),
    (plans.item_demand_classes, plans.ITEM_DEMAND_CLASSES_SQL),
    (plans.feature_drift_report, plans.FEATURE_DRIFT_REPORT_SQL),
    (plans.as_known_backtest, plans.AS_KNOWN_BACKTEST_SQL),
    (plans.forecast_error_cost, plans.FORECAST_ERROR_COST_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_duckdb(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_weekday_forecast_matches_a_loop(spark):
    units = {("A", "x"): [5, 0, 7, 1, 9, 2, 4, 8, 3, 7, 0, 9, 6, 4, 1, 1, 7, 5, 9, 0, 4], ("A", "new"): [3, 4]}
    rows = [{"date": MONDAY + dt.timedelta(days=21 - len(u) + i), "store_id": s, "item_id": k, "units_sold": n}
            for (s, k), u in units.items() for i, n in enumerate(u) if n or i == 0]
    out = demand.weekday_forecast(materialize(panel.daily_rollup(sales_rows(spark, rows)))).collect()
    assert len(out) == 28
    last = MONDAY + dt.timedelta(days=20)
    for key, u in units.items():
        fits = []
        for a in (0.1, 0.3, 0.5):
            levels, error = {}, 0.0
            for i, n in enumerate(u):
                day = (21 - len(u) + i) % 7
                if day in levels:
                    error += (n - levels[day]) ** 2
                    levels[day] += a * (n - levels[day])
                else:
                    levels[day] = float(n)
            fits.append((error, a, levels))
        error, a, levels = next(f for f in fits if f[0] <= min(fits)[0] + 1e-6)
        for r in (r for r in out if (r.store_id, r.item_id) == key):
            assert (r.origin_date, r.forecast_date) == (last, last + dt.timedelta(days=r.horizon))
            want = levels.get(r.forecast_date.weekday())
            assert r.prediction is None if want is None else math.isclose(r.prediction, want)
            assert r.smoothing == a and math.isclose(r.error, error)


def test_merged_record_takes_the_latest_values(spark):
    early, late = dt.datetime(2025, 1, 7), dt.datetime(2025, 1, 8)
    rows = sales_rows(spark, [
        {"record_id": 1, "date": MONDAY, "store_id": "A", "item_id": "x", "units_sold": 9, "loaded_at": early},
        {"record_id": 1, "date": MONDAY, "store_id": None, "item_id": "x", "units_sold": 2, "loaded_at": late,
         "category": " TOYS ", "promotion_type": "None", "revenue": float("nan")},
        {"record_id": 1, "date": MONDAY, "store_id": "A", "item_id": None, "units_sold": 3, "loaded_at": late,
         "category": None, "promotion_type": " ", "revenue": 4.0}])
    r = qa.merged_records(rows).first()
    assert (r.store_id, r.item_id, r.units_sold, r.category) == ("A", "x", 3, "toys")
    assert (r.promotion_type, r.revenue, r.copies, r.versions) == ("no_promotion", 4.0, 3, 2)


def test_unusual_records_keep_repeats(spark):
    rows = [{"date": MONDAY, "store_id": "A", "item_id": "x", "units_sold": n} for n in (1, 2, 2, 3, 3, 13, 13)]
    got = sorted((r.units_sold, r.score) for r in qa.unusual_records(sales_rows(spark, rows), 5.0).collect())
    assert got == [(13, 10.0), (13, 10.0)]
