"""Jobs that build the daily rollup, the dense panel, the calendar and the feature table.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.operators import features as feat
from tillcast.operators import panel as pnl
from tillcast.operators import split
from tillcast.operators.series_arrays import complete_features
from tillcast.sources.storage import materialize
from tillcast.sources.tables import read_sales


def build_features(sales: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG,
                   with_targets: bool = True, drop: bool = True, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Sales records -> the 49-column feature table (one lazy plan).

    Rollup, one row per day of each series sold, per-series fills, shared calendar, calendar parts,
    lags, rolling statistics, price and promotion features, targets, and the
    drop of incomplete rows. The rollup feeds the grid bounds, the grid join
    and the calendar, so it is materialised once instead of re-aggregating
    the raw records three times. Pairs that never had a sale have no price, so
    they could only be dropped again. Readers of few ``columns`` name them, so that no others are made.
    """
    rollup = materialize(pnl.daily_rollup(sales))
    if drop and with_targets:
        return complete_features(rollup, cfg, columns)
    panel = pnl.dense_panel(rollup, unsold=False)
    table = feat.add_features(panel, cfg, with_targets)
    return feat.drop_incomplete(table, cfg) if drop else table


def latest_features(sales: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature row of every series on the last date, from the days that its features look back on."""
    state = materialize(pnl.recent_rollup(pnl.daily_rollup(sales), max(*cfg.lags, *cfg.windows)))
    table = feat.add_features(pnl.dense_panel(state, unsold=False), cfg, with_targets=False)
    return table.where(F.col("date") == pnl.date_bounds(state)[1])


def daily_store_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store, item and day with the per-column rollup rules."""
    return pnl.daily_rollup(read_sales(spark, data_dir))


def dense_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date x store x item of the rollup, gaps filled per series, shared calendar."""
    return pnl.dense_panel(materialize(pnl.daily_rollup(read_sales(spark, data_dir))))


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One calendar row per day of the span, shared by all series."""
    return pnl.daily_calendar(materialize(pnl.daily_rollup(read_sales(spark, data_dir))))


def series_span_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series filled between its own first and last sale date."""
    return pnl.reindex_series(pnl.daily_rollup(read_sales(spark, data_dir)))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense daily store-item feature table with seven horizon targets."""
    return build_features(read_sales(spark, data_dir))


def split_cutoff_date(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Exact 0.8 date quantile of the feature table over rows, and the split sizes."""
    return split.split_summary(materialize(build_features(read_sales(spark, data_dir), columns=("date",))), fraction)


def approx_split_cutoff(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Approximate cutoff date (percentile_approx) with exact split sizes."""
    return split.approx_split_summary(materialize(build_features(read_sales(spark, data_dir), columns=("date",))),
                                      fraction)


def series_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n feature rows in (store_id, item_id, date) order: a top-n, not a full sort."""
    ft = build_features(read_sales(spark, data_dir))
    return (ft.orderBy("store_id", "item_id", "date").limit(n)
            .select("store_id", "item_id", "date", "units_sold", "units_sold_lag_1",
                    "units_sold_lag_7", "units_sold_lag_28", "y_t_plus_1", "y_t_plus_7"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw records and of the feature table."""
    sales = read_sales(spark, data_dir)
    ft = build_features(sales)
    raw = sales.agg(F.count("*").alias("rows")).select(
        F.lit("sales_records").alias("table_name"), "rows",
        F.lit(len(sales.columns)).alias("columns"))
    built = ft.agg(F.count("*").alias("rows")).select(
        F.lit("feature_table").alias("table_name"), "rows",
        F.lit(len(ft.columns)).alias("columns"))
    return raw.unionByName(built)


def model_matrix(spark: SparkSession, data_dir: str, split_name: str = "train",
                 cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keys, the 23 model features as one double array, and the seven targets."""
    ft = materialize(build_features(read_sales(spark, data_dir), cfg, columns=(*cfg.keys, "date", *cfg.features, *cfg.targets)))
    train, test = split.time_split(ft, cfg.split_fraction)
    part = train if split_name == "train" else test
    return matrix(part, cfg)


def matrix(features: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    return features.select(
        "store_id", "item_id", "date",
        F.array(*[F.col(c).cast("double") for c in cfg.features]).alias("features"),
        *cfg.targets)


DAILY_STORE_ITEM_ROLLUP_SQL = """
SELECT store_id, item_id, date,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold,
       max(revenue) AS revenue,
       avg(avg_price) AS avg_price,
       avg(footfall) AS footfall,
       avg(promotion_discount_pct) AS promotion_discount_pct,
       max(is_holiday) AS is_holiday,
       arg_min(category, (record_id, loaded_at, category)) FILTER (WHERE category IS NOT NULL) AS category,
       arg_min(sub_category, (record_id, loaded_at, sub_category)) FILTER (WHERE sub_category IS NOT NULL) AS sub_category,
       arg_min(is_weekend, (record_id, loaded_at, is_weekend)) FILTER (WHERE is_weekend IS NOT NULL) AS is_weekend,
       arg_min(promotion_type, (record_id, loaded_at, promotion_type)) FILTER (WHERE promotion_type IS NOT NULL) AS promotion_type,
       arg_min(holiday_type, (record_id, loaded_at, holiday_type)) FILTER (WHERE holiday_type IS NOT NULL) AS holiday_type,
       arg_min(weather_condition, (record_id, loaded_at, weather_condition)) FILTER (WHERE weather_condition IS NOT NULL) AS weather_condition,
       arg_min(temperature_c, (record_id, loaded_at, temperature_c)) FILTER (WHERE temperature_c IS NOT NULL) AS temperature_c,
       CAST(month(date) AS INTEGER) AS month
FROM sales_records
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date IS NOT NULL
GROUP BY store_id, item_id, date
"""

DAILY_CALENDAR_SQL = f"""
WITH r AS ({DAILY_STORE_ITEM_ROLLUP_SQL}),
d AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM r),
c AS (
  SELECT date,
    arg_min(is_weekend, (store_id, item_id)) FILTER (WHERE is_weekend IS NOT NULL) AS is_weekend,
    arg_min(is_holiday, (store_id, item_id)) FILTER (WHERE is_holiday IS NOT NULL) AS is_holiday,
    arg_min(holiday_type, (store_id, item_id)) FILTER (WHERE holiday_type IS NOT NULL) AS holiday_type,
    arg_min(weather_condition, (store_id, item_id)) FILTER (WHERE weather_condition IS NOT NULL) AS weather_condition,
    arg_min(temperature_c, (store_id, item_id)) FILTER (WHERE temperature_c IS NOT NULL) AS temperature_c,
    arg_min(month, (store_id, item_id)) FILTER (WHERE month IS NOT NULL) AS month
  FROM r GROUP BY date)
SELECT d.date, c.is_weekend, c.is_holiday, c.holiday_type, c.weather_condition, c.temperature_c, c.month
FROM d LEFT JOIN c USING (date)
"""

DENSE_DAILY_PANEL_SQL = f"""
WITH r AS ({DAILY_STORE_ITEM_ROLLUP_SQL}),
cal AS ({DAILY_CALENDAR_SQL}),
g AS (
  SELECT cal.date, s.store_id, i.item_id
  FROM cal, (SELECT DISTINCT store_id FROM r) s, (SELECT DISTINCT item_id FROM r) i),
j AS (
  SELECT g.date, g.store_id, g.item_id, r.category, r.sub_category, r.units_sold, r.revenue,
         r.avg_price, r.footfall, r.promotion_type, r.promotion_discount_pct
  FROM g LEFT JOIN r ON g.date = r.date AND g.store_id = r.store_id AND g.item_id = r.item_id),
k AS (
  SELECT j.*,
    count(category) OVER run AS g_category, count(sub_category) OVER run AS g_sub_category,
    count(avg_price) OVER run AS g_avg_price, count(footfall) OVER run AS g_footfall
  FROM j
  WINDOW run AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s1 AS (
  SELECT store_id, item_id,
    arg_min(category, date) FILTER (WHERE category IS NOT NULL) AS first_category,
    arg_min(sub_category, date) FILTER (WHERE sub_category IS NOT NULL) AS first_sub_category,
    arg_min(avg_price, date) FILTER (WHERE avg_price IS NOT NULL) AS first_avg_price,
    arg_min(footfall, date) FILTER (WHERE footfall IS NOT NULL) AS first_footfall
  FROM r GROUP BY store_id, item_id),
f AS (
  SELECT k.date, k.store_id, k.item_id,
    coalesce(max(category) OVER (PARTITION BY k.store_id, k.item_id, g_category), s1.first_category) AS category,
    coalesce(max(sub_category) OVER (PARTITION BY k.store_id, k.item_id, g_sub_category), s1.first_sub_category) AS sub_category,
    coalesce(units_sold, 0) AS units_sold,
    coalesce(revenue, 0.0) AS revenue,
    coalesce(max(avg_price) OVER (PARTITION BY k.store_id, k.item_id, g_avg_price), s1.first_avg_price) AS avg_price,
    coalesce(max(footfall) OVER (PARTITION BY k.store_id, k.item_id, g_footfall), s1.first_footfall) AS footfall,
    coalesce(promotion_type, 'no_promotion') AS promotion_type,
    coalesce(promotion_discount_pct, 0.0) AS promotion_discount_pct
  FROM k LEFT JOIN s1 ON k.store_id = s1.store_id AND k.item_id = s1.item_id)
SELECT f.date, f.store_id, f.item_id, f.category, f.sub_category, f.units_sold, f.revenue,
       f.avg_price, f.footfall, f.promotion_type, f.promotion_discount_pct,
       cal.is_weekend, cal.is_holiday, cal.holiday_type, cal.weather_condition, cal.temperature_c, cal.month
FROM f LEFT JOIN cal USING (date)
"""

FEATURE_TABLE_SQL = f"""
WITH p AS ({DENSE_DAILY_PANEL_SQL}),
x AS (
  SELECT p.*,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
    CAST(weekofyear(date) AS INTEGER) AS week_of_year,
    CAST(day(date) = 1 AS INTEGER) AS is_month_start,
    CAST(date = last_day(date) AS INTEGER) AS is_month_end,
    lag(units_sold, 1) OVER w AS units_sold_lag_1,
    lag(units_sold, 3) OVER w AS units_sold_lag_3,
    lag(units_sold, 7) OVER w AS units_sold_lag_7,
    lag(units_sold, 14) OVER w AS units_sold_lag_14,
    lag(units_sold, 28) OVER w AS units_sold_lag_28,
    CASE WHEN count(units_sold) OVER f7 = 7 THEN avg(units_sold) OVER f7 END AS rolling_mean_7,
    CASE WHEN count(units_sold) OVER f14 = 14 THEN avg(units_sold) OVER f14 END AS rolling_mean_14,
    CASE WHEN count(units_sold) OVER f28 = 28 THEN avg(units_sold) OVER f28 END AS rolling_mean_28,
    CASE WHEN count(units_sold) OVER f7 = 7 THEN stddev_samp(units_sold) OVER f7 END AS rolling_std_7,
    CASE WHEN count(units_sold) OVER f14 = 14 THEN stddev_samp(units_sold) OVER f14 END AS rolling_std_14,
    CASE WHEN count(units_sold) OVER f28 = 28 THEN stddev_samp(units_sold) OVER f28 END AS rolling_std_28,
    CASE WHEN count(units_sold) OVER f7 = 7 THEN max(units_sold) OVER f7 END AS rolling_max_7,
    CAST(units_sold = 0 AS INTEGER) AS zero_sales_flag,
    lag(avg_price, 7) OVER w AS price_lag_7,
    (avg_price - lag(avg_price, 7) OVER w) / NULLIF(lag(avg_price, 7) OVER w, 0) AS price_change_pct_7,
    CAST(promotion_discount_pct > 0 AS INTEGER) AS promo_flag,
    CASE WHEN count(units_sold) OVER f7 = 7
         THEN CAST(sum(CAST(promotion_discount_pct > 0 AS INTEGER)) OVER f7 AS BIGINT) END AS promo_days_last_7,
    sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin,
    cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
    sin(2 * pi() * month / 12) AS month_sin,
    cos(2 * pi() * month / 12) AS month_cos,
    lead(units_sold, 1) OVER w AS y_t_plus_1,
    lead(units_sold, 2) OVER w AS y_t_plus_2,
    lead(units_sold, 3) OVER w AS y_t_plus_3,
    lead(units_sold, 4) OVER w AS y_t_plus_4,
    lead(units_sold, 5) OVER w AS y_t_plus_5,
    lead(units_sold, 6) OVER w AS y_t_plus_6,
    lead(units_sold, 7) OVER w AS y_t_plus_7
  FROM p
  WINDOW w AS (PARTITION BY store_id, item_id ORDER BY date),
         f7 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         f14 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
         f28 AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT * FROM x
WHERE COLUMNS(*) IS NOT NULL
"""

SERIES_SPAN_REINDEX_SQL = f"""
WITH r AS ({DAILY_STORE_ITEM_ROLLUP_SQL}),
s AS (SELECT store_id, item_id, min(date) AS lo, max(date) AS hi FROM r GROUP BY store_id, item_id),
d AS (SELECT store_id, item_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
j AS (
  SELECT d.store_id, d.item_id, d.date, r.date IS NOT NULL AS observed, r.units_sold, r.revenue,
         r.avg_price, r.footfall, r.promotion_type
  FROM d LEFT JOIN r ON d.store_id = r.store_id AND d.item_id = r.item_id AND d.date = r.date),
k AS (
  SELECT j.*, count(avg_price) OVER run AS g_avg_price, count(footfall) OVER run AS g_footfall
  FROM j
  WINDOW run AS (PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s1 AS (
  SELECT store_id, item_id,
    arg_min(avg_price, date) FILTER (WHERE avg_price IS NOT NULL) AS first_avg_price,
    arg_min(footfall, date) FILTER (WHERE footfall IS NOT NULL) AS first_footfall
  FROM r GROUP BY store_id, item_id)
SELECT k.store_id, k.item_id, k.date, k.observed,
  coalesce(units_sold, 0) AS units_sold,
  coalesce(revenue, 0.0) AS revenue,
  coalesce(max(avg_price) OVER (PARTITION BY k.store_id, k.item_id, g_avg_price), s1.first_avg_price) AS avg_price,
  coalesce(max(footfall) OVER (PARTITION BY k.store_id, k.item_id, g_footfall), s1.first_footfall) AS footfall,
  coalesce(promotion_type, 'no_promotion') AS promotion_type
FROM k LEFT JOIN s1 ON k.store_id = s1.store_id AND k.item_id = s1.item_id
"""

SPLIT_CUTOFF_DATE_SQL = f"""
WITH t AS ({FEATURE_TABLE_SQL}),
q AS (SELECT quantile_cont(CAST(date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cutoff_day FROM t)
SELECT q.cutoff_day,
       CAST(DATE '1970-01-01' + CAST(floor(q.cutoff_day) AS INTEGER) AS DATE) AS cutoff_date,
       CAST(count(*) FILTER (WHERE (t.date - DATE '1970-01-01') <= q.cutoff_day) AS BIGINT) AS train_rows,
       CAST(count(*) FILTER (WHERE (t.date - DATE '1970-01-01') > q.cutoff_day) AS BIGINT) AS test_rows
FROM t, q GROUP BY q.cutoff_day
"""

SERIES_HEAD_SQL = f"""
SELECT store_id, item_id, date, units_sold, units_sold_lag_1, units_sold_lag_7, units_sold_lag_28,
       y_t_plus_1, y_t_plus_7
FROM ({FEATURE_TABLE_SQL})
ORDER BY store_id, item_id, date
LIMIT 10
"""

TABLE_SHAPE_SQL = f"""
SELECT 'sales_records' AS table_name, CAST(count(*) AS BIGINT) AS rows, 18 AS columns FROM sales_records
UNION ALL
SELECT 'feature_table', CAST(count(*) AS BIGINT), 49 FROM ({FEATURE_TABLE_SQL})
"""
