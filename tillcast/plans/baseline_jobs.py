"""Naive and rule-based forecasts on the test split: errors, scores, selection, backtests.

The test split is the feature rows dated after the 0.8 date quantile. Scores are
taken from error totals per date, so neither the cutoff nor the split needs a
stored feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions.calendar import day_number
from tillcast.functions.stats import ratio
from tillcast.operators import evaluation as ev
from tillcast.operators import split
from tillcast.plans.panel_jobs import DENSE_DAILY_PANEL_SQL, FEATURE_TABLE_SQL, build_features
from tillcast.sources.storage import materialize
from tillcast.sources.tables import read_sales

CANDIDATES = ("naive_lag7", "seasonal_naive", "rolling_mean_7")


def holdout_features(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Keys, last week's units, the targets and ``keep`` of the test rows."""
    columns = (*cfg.keys, "date", f"units_sold_lag_{cfg.naive_lag}", *cfg.targets, *keep)
    return split.test_rows(materialize(build_features(read_sales(spark, data_dir), cfg, columns=columns).select(*columns)),
                           cfg.split_fraction)


def naive_errors(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Stored error totals of the naive forecast per date and horizon (and ``by``), all dates."""
    cfg = DEFAULT_CONFIG
    features = build_features(read_sales(spark, data_dir), cfg, columns=("date", f"units_sold_lag_{cfg.naive_lag}", *cfg.targets, *by))
    return materialize(ev.daily_errors(features, {"naive_lag7": ev.naive_lag()}, by))


def naive_baseline_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wrong last week's units are as a forecast for each of the next seven days."""
    return ev.baseline_by_horizon(ev.errors_after(naive_errors(spark, data_dir)))


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row and horizon with actual units, the naive forecast and its error."""
    preds = ev.naive_forecast(holdout_features(spark, data_dir))
    return preds.withColumn("error", F.col("prediction") - F.col("actual"))


def candidate_forecast_scores(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """WAPE and MAE per rule and horizon, with pooled and mean-over-horizon WAPE.

    The seasonal-naive inputs are extra lags made in the same pass as the
    features, so those are built once.
    """
    with_lags = ev.seasonal_lags(cfg)
    units = ("units_sold", *[f"units_sold_lag_{k}" for k in with_lags.lags])
    table = build_features(read_sales(spark, data_dir), with_lags, columns=("date", *units, "rolling_mean_7", *cfg.targets))
    seasonal = ev.seasonal_lag_columns(cfg)
    extended = table.withColumns(seasonal)
    forecasts = (ev.naive_lag(cfg), [F.col(c) for c in seasonal], [F.col("rolling_mean_7")] * cfg.horizon)
    errors = materialize(ev.daily_errors(extended, dict(zip(CANDIDATES, forecasts))))
    position = F.array_position(F.array(*[F.lit(m) for m in CANDIDATES]), F.col("model")).cast("int")
    return ev.horizon_scores(ev.errors_after(errors, cfg.split_fraction)).select(
        "model", position.alias("position"), "horizon", "wape", "mae", "pooled_wape", "mean_wape")


def forecast_selection_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest mean WAPE rule, checked against the naive baseline."""
    return ev.select_best(candidate_forecast_scores(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str,
                            fractions: tuple[float, ...] = (0.6, 0.7, 0.8, 0.9)) -> DataFrame:
    """Naive WAPE per horizon at several cutoffs, all taken from the same totals per date."""
    errors = naive_errors(spark, data_dir)
    cutoffs = ev.error_cutoffs(errors, fractions)
    tagged = errors.select("*", F.posexplode(F.array(*[F.lit(f) for f in fractions])).alias("i", "fraction"))
    cutoff = F.element_at(cutoffs, F.col("i") + 1)
    return tagged.where(day_number("date") > cutoff).withColumn(
        "cutoff_date", F.date_from_unix_date(F.floor(cutoff).cast("int"))).groupBy(
        "fraction", "cutoff_date", "horizon").agg(*ev.total_errors()).select(
        "fraction", "cutoff_date", "horizon", *ev.scored())


def naive_wape_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive test error per category and horizon."""
    errors = ev.errors_after(naive_errors(spark, data_dir, ("category",)))
    return errors.groupBy("category", "horizon").agg(*ev.total_errors()).select("category", "horizon", *ev.scored())


def naive_wape_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled naive WAPE and bias per store over all seven horizons."""
    errors = ev.errors_after(naive_errors(spark, data_dir, ("store_id",)))
    return errors.groupBy("store_id").agg(
        F.sum("rows").alias("pairs"),
        ratio(F.sum("abs_error"), F.sum("actual_total")).alias("wape"),
        ratio(F.sum("signed_error"), F.sum("actual_total")).alias("bias"))


def forecast_bias_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over- and under-forecast counts and relative bias of the naive forecast per horizon."""
    return ev.errors_after(naive_errors(spark, data_dir)).groupBy("horizon").agg(
        F.sum("over").alias("over"), F.sum("under").alias("under"),
        ratio(F.sum("signed_error"), F.sum("actual_total")).alias("bias"))


TEST_ROWS_SQL = f"""
WITH t AS ({FEATURE_TABLE_SQL})
SELECT * FROM t
WHERE (date - DATE '1970-01-01') > (SELECT quantile_cont(CAST(date - DATE '1970-01-01' AS DOUBLE), 0.8) FROM t)
"""

NAIVE_LONG_SQL = f"""
SELECT 'naive_lag7' AS model, store_id, item_id, date, category, h.horizon,
       CASE h.horizon WHEN 1 THEN y_t_plus_1 WHEN 2 THEN y_t_plus_2 WHEN 3 THEN y_t_plus_3
            WHEN 4 THEN y_t_plus_4 WHEN 5 THEN y_t_plus_5 WHEN 6 THEN y_t_plus_6
            ELSE y_t_plus_7 END AS actual,
       CAST(units_sold_lag_7 AS DOUBLE) AS prediction
FROM ({TEST_ROWS_SQL}) t, (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS horizon) h
"""

NAIVE_BASELINE_BY_HORIZON_SQL = f"""
WITH p AS ({NAIVE_LONG_SQL}),
g AS (
  SELECT horizon, count(*) AS rows, CAST(sum(abs(actual - prediction)) AS BIGINT) AS abs_error,
         CAST(sum(actual) AS BIGINT) AS actual_total FROM p GROUP BY horizon
  UNION ALL
  SELECT 0, count(*), CAST(sum(abs(actual - prediction)) AS BIGINT), CAST(sum(actual) AS BIGINT) FROM p)
SELECT horizon, CAST(rows AS BIGINT) AS rows, abs_error, actual_total,
       abs_error / NULLIF(actual_total, 0) AS wape, abs_error / rows AS mae
FROM g
"""

NAIVE_FORECAST_ERRORS_SQL = f"""
SELECT model, store_id, item_id, date, horizon, actual, prediction, prediction - actual AS error
FROM ({NAIVE_LONG_SQL})
"""

NAIVE_WAPE_BY_CATEGORY_SQL = f"""
SELECT category, horizon, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(abs(actual - prediction)) AS BIGINT) AS abs_error,
       CAST(sum(actual) AS BIGINT) AS actual_total,
       sum(abs(actual - prediction)) / NULLIF(sum(actual), 0) AS wape
FROM ({NAIVE_LONG_SQL}) GROUP BY category, horizon
"""

NAIVE_WAPE_BY_STORE_SQL = f"""
SELECT store_id, CAST(count(*) AS BIGINT) AS pairs,
       sum(abs(prediction - actual)) / NULLIF(sum(actual), 0) AS wape,
       sum(prediction - actual) / NULLIF(sum(actual), 0) AS bias
FROM ({NAIVE_LONG_SQL}) GROUP BY store_id
"""

FORECAST_BIAS_BY_HORIZON_SQL = f"""
SELECT horizon, CAST(count(*) FILTER (WHERE prediction > actual) AS BIGINT) AS over,
       CAST(count(*) FILTER (WHERE prediction < actual) AS BIGINT) AS under,
       sum(prediction - actual) / NULLIF(sum(actual), 0) AS bias
FROM ({NAIVE_LONG_SQL}) GROUP BY horizon
"""

ROLLING_ORIGIN_BACKTEST_SQL = f"""
WITH t AS ({FEATURE_TABLE_SQL}),
qs AS (SELECT quantile_cont(CAST(date - DATE '1970-01-01' AS DOUBLE), [0.6, 0.7, 0.8, 0.9]) AS q FROM t),
q AS (SELECT [0.6, 0.7, 0.8, 0.9][i] AS fraction, qs.q[i] AS q FROM qs, range(1, 5) r(i)),
h AS (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS horizon),
p AS (
  SELECT CAST(q.fraction AS DOUBLE) AS fraction,
         CAST(DATE '1970-01-01' + CAST(floor(q.q) AS INTEGER) AS DATE) AS cutoff_date, h.horizon,
         CASE h.horizon WHEN 1 THEN y_t_plus_1 WHEN 2 THEN y_t_plus_2 WHEN 3 THEN y_t_plus_3
              WHEN 4 THEN y_t_plus_4 WHEN 5 THEN y_t_plus_5 WHEN 6 THEN y_t_plus_6
              ELSE y_t_plus_7 END AS actual,
         units_sold_lag_7 AS prediction
  FROM t, q, h WHERE (t.date - DATE '1970-01-01') > q.q)
SELECT fraction, cutoff_date, horizon, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(abs(actual - prediction)) AS BIGINT) AS abs_error,
       CAST(sum(actual) AS BIGINT) AS actual_total,
       sum(abs(actual - prediction)) / NULLIF(sum(actual), 0) AS wape
FROM p GROUP BY fraction, cutoff_date, horizon
"""

CANDIDATE_LONG_SQL = f"""
WITH t AS ({TEST_ROWS_SQL}),
p AS ({DENSE_DAILY_PANEL_SQL}),
h AS (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS horizon),
l AS (
  SELECT t.store_id, t.item_id, t.date, h.horizon, t.units_sold_lag_7, t.rolling_mean_7,
         CASE h.horizon WHEN 1 THEN y_t_plus_1 WHEN 2 THEN y_t_plus_2 WHEN 3 THEN y_t_plus_3
              WHEN 4 THEN y_t_plus_4 WHEN 5 THEN y_t_plus_5 WHEN 6 THEN y_t_plus_6
              ELSE y_t_plus_7 END AS actual
  FROM t, h)
SELECT 'naive_lag7' AS model, 1 AS position, horizon, actual, CAST(units_sold_lag_7 AS DOUBLE) AS prediction FROM l
UNION ALL
SELECT 'seasonal_naive', 2, l.horizon, l.actual, CAST(p.units_sold AS DOUBLE)
FROM l JOIN p ON p.store_id = l.store_id AND p.item_id = l.item_id
             AND p.date = CAST(l.date + (l.horizon - 7) * INTERVAL 1 DAY AS DATE)
UNION ALL
SELECT 'rolling_mean_7', 3, horizon, actual, rolling_mean_7 FROM l
"""

CANDIDATE_FORECAST_SCORES_SQL = f"""
WITH s AS (
  SELECT model, position, horizon, sum(abs(actual - prediction)) AS ae, sum(actual) AS tot, count(*) AS n
  FROM ({CANDIDATE_LONG_SQL}) GROUP BY model, position, horizon)
SELECT model, CAST(position AS INTEGER) AS position, horizon, ae / NULLIF(tot, 0) AS wape, ae / n AS mae,
       sum(ae) OVER (PARTITION BY model) / NULLIF(sum(tot) OVER (PARTITION BY model), 0) AS pooled_wape,
       avg(ae / NULLIF(tot, 0)) OVER (PARTITION BY model) AS mean_wape
FROM s
"""

FORECAST_SELECTION_GATE_SQL = f"""
WITH m AS (SELECT DISTINCT model, position, mean_wape FROM ({CANDIDATE_FORECAST_SCORES_SQL})),
w AS (SELECT model, mean_wape FROM m WHERE mean_wape IS NOT NULL ORDER BY mean_wape, position LIMIT 1),
b AS (SELECT max(mean_wape) AS baseline_mean_wape FROM m WHERE model = 'naive_lag7')
SELECT w.model AS winner, w.mean_wape AS winner_mean_wape, b.baseline_mean_wape,
       coalesce(w.mean_wape <= b.baseline_mean_wape, false) AS passed
FROM b LEFT JOIN w ON true
"""
