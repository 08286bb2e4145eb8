"""Demand-analysis and profiling reports over the raw sales records.

Each job takes a SparkSession and the folder holding the tables. The
``*_SQL`` constants state the same reports in DuckDB SQL over views named
after the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import analysis as an
from tillcast.operators import profile as pf
from tillcast.sources.tables import read_sales, read_stores


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units and records per calendar date across all stores and items."""
    return an.daily_sales_trend(read_sales(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per record for each month of the year, pooling years."""
    return an.monthly_seasonality(read_sales(spark, data_dir))


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per record on weekend and weekday records."""
    return an.weekend_effect(read_sales(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per record on holiday and ordinary-day records."""
    return an.holiday_effect(read_sales(spark, data_dir))


def holiday_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday types ranked by mean units per record, highest first."""
    return an.holiday_type_ranking(read_sales(spark, data_dir))


def promotion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median units per record for each promotion type."""
    return an.promotion_effect(read_sales(spark, data_dir))


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per record for each weather condition."""
    return an.weather_effect(read_sales(spark, data_dir))


def price_units_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of unit price and units sold."""
    return an.price_units_correlation(read_sales(spark, data_dir))


def footfall_units_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of store footfall and units sold."""
    return an.footfall_units_correlation(read_sales(spark, data_dir))


def driver_units_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted scatter points of units against price and against footfall."""
    return an.driver_units_points(read_sales(spark, data_dir))


def category_mean_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by mean units per record, lowest first."""
    return an.category_mean_ranking(read_sales(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by total units, highest first."""
    return an.category_totals(read_sales(spark, data_dir))


def sub_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units per sub-category."""
    return an.sub_category_totals(read_sales(spark, data_dir))


def item_totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total units per item within each category spelling."""
    return an.item_totals_by_category(read_sales(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based codes of category and weather labels in sorted order; null is -1."""
    return an.category_codes(read_sales(spark, data_dir))


def weather_category_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units against weather code and category code, the table behind a 3-D scatter."""
    return an.weather_category_points(read_sales(spark, data_dir))


def top_items_per_store(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling items of every store."""
    return an.top_items_per_store(read_sales(spark, data_dir), k)


def promo_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units with and without a discount per category, and their ratio."""
    return an.promo_lift_by_category(read_sales(spark, data_dir))


def promo_lift_by_store_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion lift per store and ISO week, to see where and when discounts move demand."""
    return an.promo_lift_by_store_week(read_sales(spark, data_dir))


def weekday_profile_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's units by day of week and its share of the store's week."""
    return an.weekday_profile_by_store(read_sales(spark, data_dir))


def item_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the correlation of unit price and units sold."""
    return an.item_price_correlation(read_sales(spark, data_dir))


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units by category and month in 2025 against the same month of 2024."""
    return an.category_month_growth(read_sales(spark, data_dir))


def store_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue by region, store format and month."""
    return an.store_region_totals(read_sales(spark, data_dir), read_stores(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null count and role of every sales column."""
    return pf.column_profile(read_sales(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First date, last date and number of distinct sales dates."""
    return pf.date_coverage(read_sales(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per sales column."""
    return pf.null_counts(read_sales(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats of the sales records, nulls comparing equal."""
    return pf.duplicate_count(read_sales(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric column."""
    return pf.describe(read_sales(spark, data_dir))


def distinct_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value set of each label and flag column, null included."""
    return pf.distinct_values(read_sales(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per sales column."""
    return pf.distinct_counts(read_sales(spark, data_dir))


def item_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct selling days per item across stores, summarised."""
    return pf.history_depth(read_sales(spark, data_dir))


def units_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Units sold in equal-width bins from minimum to maximum, empty bins included."""
    return pf.histogram(read_sales(spark, data_dir), "units_sold", bins)


DAILY_SALES_TREND_SQL = """
SELECT date, count(*) AS records, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
FROM sales_records WHERE date IS NOT NULL GROUP BY date
"""

MONTHLY_SEASONALITY_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month, count(*) AS records, avg(units_sold) AS mean_units
FROM sales_records WHERE date IS NOT NULL AND units_sold IS NOT NULL GROUP BY 1
"""

WEEKEND_EFFECT_SQL = """
SELECT is_weekend, count(units_sold) AS records, avg(units_sold) AS mean_units
FROM sales_records WHERE is_weekend IS NOT NULL GROUP BY is_weekend
"""

HOLIDAY_EFFECT_SQL = """
SELECT is_holiday, count(units_sold) AS records, avg(units_sold) AS mean_units
FROM sales_records WHERE is_holiday IS NOT NULL GROUP BY is_holiday
"""

WEATHER_EFFECT_SQL = """
SELECT weather_condition, count(units_sold) AS records, avg(units_sold) AS mean_units
FROM sales_records WHERE weather_condition IS NOT NULL GROUP BY weather_condition
"""

HOLIDAY_TYPE_RANKING_SQL = """
SELECT holiday_type, records, mean_units,
       CAST(row_number() OVER (ORDER BY mean_units DESC NULLS LAST, holiday_type) AS INTEGER) AS rank
FROM (SELECT holiday_type, count(units_sold) AS records, avg(units_sold) AS mean_units
      FROM sales_records WHERE holiday_type IS NOT NULL GROUP BY holiday_type)
"""

PROMOTION_EFFECT_SQL = """
SELECT promotion_type, count(*) AS records, avg(units_sold) AS mean_units,
       quantile_cont(units_sold, 0.5) AS median_units
FROM sales_records WHERE promotion_type IS NOT NULL AND units_sold IS NOT NULL
GROUP BY promotion_type
"""

PRICE_UNITS_CORRELATION_SQL = """
SELECT count(*) AS pairs,
       CASE WHEN var_samp(avg_price) > 0 AND var_samp(units_sold) > 0
            THEN covar_samp(avg_price, units_sold) / sqrt(var_samp(avg_price) * var_samp(units_sold)) END
         AS correlation
FROM sales_records WHERE avg_price IS NOT NULL AND units_sold IS NOT NULL
"""

FOOTFALL_UNITS_CORRELATION_SQL = """
SELECT count(*) AS pairs,
       CASE WHEN var_samp(footfall) > 0 AND var_samp(units_sold) > 0
            THEN covar_samp(footfall, units_sold) / sqrt(var_samp(footfall) * var_samp(units_sold)) END
         AS correlation
FROM sales_records WHERE footfall IS NOT NULL AND units_sold IS NOT NULL
"""

DRIVER_UNITS_POINTS_SQL = """
SELECT 'avg_price' AS driver, CAST(avg_price AS DOUBLE) AS x, units_sold, count(*) AS points
FROM sales_records WHERE avg_price IS NOT NULL AND units_sold IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'footfall', CAST(footfall AS DOUBLE), units_sold, count(*)
FROM sales_records WHERE footfall IS NOT NULL AND units_sold IS NOT NULL GROUP BY 2, 3
"""

CATEGORY_MEAN_RANKING_SQL = """
SELECT category, records, mean_units,
       CAST(row_number() OVER (ORDER BY mean_units ASC NULLS LAST, category) AS INTEGER) AS rank
FROM (SELECT category, count(units_sold) AS records, avg(units_sold) AS mean_units
      FROM sales_records WHERE category IS NOT NULL GROUP BY category)
"""

CATEGORY_TOTALS_SQL = """
SELECT category, units, CAST(row_number() OVER (ORDER BY units DESC, category) AS INTEGER) AS rank
FROM (SELECT category, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
      FROM sales_records WHERE category IS NOT NULL GROUP BY category)
"""

SUB_CATEGORY_TOTALS_SQL = """
SELECT sub_category, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
FROM sales_records WHERE sub_category IS NOT NULL GROUP BY sub_category
"""

ITEM_TOTALS_BY_CATEGORY_SQL = """
SELECT category, item_id, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
FROM sales_records WHERE category IS NOT NULL AND item_id IS NOT NULL GROUP BY category, item_id
"""

CATEGORY_CODES_SQL = """
SELECT 'category' AS column_name, label,
       CAST(CASE WHEN label IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY label) - 1 END AS INTEGER) AS code
FROM (SELECT DISTINCT category AS label FROM sales_records WHERE category IS NOT NULL)
UNION ALL
SELECT DISTINCT 'category', NULL, -1 FROM sales_records WHERE category IS NULL
UNION ALL
SELECT 'weather_condition', label, CAST(dense_rank() OVER (ORDER BY label) - 1 AS INTEGER)
FROM (SELECT DISTINCT weather_condition AS label FROM sales_records WHERE weather_condition IS NOT NULL)
UNION ALL
SELECT DISTINCT 'weather_condition', NULL, -1 FROM sales_records WHERE weather_condition IS NULL
"""

WEATHER_CATEGORY_POINTS_SQL = f"""
WITH codes AS ({CATEGORY_CODES_SQL})
SELECT coalesce(w.code, -1) AS weather_code, coalesce(c.code, -1) AS category_code,
       s.weather_condition, s.category, s.units_sold, count(*) AS points
FROM sales_records s
LEFT JOIN (SELECT label, code FROM codes WHERE column_name = 'weather_condition' AND label IS NOT NULL) w
  ON s.weather_condition = w.label
LEFT JOIN (SELECT label, code FROM codes WHERE column_name = 'category' AND label IS NOT NULL) c
  ON s.category = c.label
WHERE s.units_sold IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

TOP_ITEMS_PER_STORE_SQL = """
SELECT store_id, rank, item_id, units FROM (
  SELECT store_id, item_id, units,
         CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT store_id, item_id, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
        FROM sales_records WHERE store_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

PROMO_LIFT_BY_CATEGORY_SQL = """
SELECT category, promo_mean, base_mean, promo_mean / NULLIF(base_mean, 0) AS lift FROM (
  SELECT category,
         avg(units_sold) FILTER (WHERE promotion_discount_pct > 0) AS promo_mean,
         avg(units_sold) FILTER (WHERE promotion_discount_pct = 0) AS base_mean
  FROM sales_records
  WHERE category IS NOT NULL AND units_sold IS NOT NULL AND promotion_discount_pct IS NOT NULL
  GROUP BY category)
"""

PROMO_LIFT_BY_STORE_WEEK_SQL = """
SELECT store_id, iso_week, promo_records, promo_mean, base_mean, promo_mean / NULLIF(base_mean, 0) AS lift
FROM (
  SELECT store_id,
         printf('%d-W%02d', isoyear(date), weekofyear(date)) AS iso_week,
         count(*) FILTER (WHERE promotion_discount_pct > 0) AS promo_records,
         avg(units_sold) FILTER (WHERE promotion_discount_pct > 0) AS promo_mean,
         avg(units_sold) FILTER (WHERE promotion_discount_pct = 0) AS base_mean
  FROM sales_records
  WHERE store_id IS NOT NULL AND date IS NOT NULL AND units_sold IS NOT NULL
    AND promotion_discount_pct IS NOT NULL
  GROUP BY 1, 2)
"""

WEEKDAY_PROFILE_BY_STORE_SQL = """
SELECT store_id, day_of_week, units,
       units / NULLIF(sum(units) OVER (PARTITION BY store_id), 0) AS share
FROM (SELECT store_id, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
             CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
      FROM sales_records WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2)
"""

ITEM_PRICE_CORRELATION_SQL = """
SELECT item_id,
       count(*) FILTER (WHERE avg_price IS NOT NULL AND units_sold IS NOT NULL) AS pairs,
       CASE WHEN var_samp(avg_price) FILTER (WHERE units_sold IS NOT NULL) > 0
             AND var_samp(units_sold) FILTER (WHERE avg_price IS NOT NULL) > 0
            THEN covar_samp(avg_price, units_sold)
                 / sqrt(var_samp(avg_price) FILTER (WHERE units_sold IS NOT NULL)
                        * var_samp(units_sold) FILTER (WHERE avg_price IS NOT NULL)) END AS correlation
FROM sales_records WHERE item_id IS NOT NULL GROUP BY item_id
"""

CATEGORY_MONTH_GROWTH_SQL = """
SELECT category, month, units_2024, units_2025,
       units_2025 / NULLIF(units_2024, 0) - 1 AS growth FROM (
  SELECT category, CAST(month(date) AS INTEGER) AS month,
         CAST(coalesce(sum(units_sold) FILTER (WHERE year(date) = 2024), 0) AS BIGINT) AS units_2024,
         CAST(coalesce(sum(units_sold) FILTER (WHERE year(date) = 2025), 0) AS BIGINT) AS units_2025
  FROM sales_records
  WHERE category IS NOT NULL AND date IS NOT NULL AND year(date) IN (2024, 2025)
  GROUP BY 1, 2)
"""

STORE_REGION_TOTALS_SQL = """
SELECT st.region, st.format, strftime(s.date, '%Y-%m') AS month,
       CAST(sum(s.units_sold) AS BIGINT) AS units, sum(s.revenue) AS revenue,
       count(DISTINCT s.store_id) AS stores
FROM sales_records s JOIN stores st ON s.store_id = st.store_id
WHERE s.date IS NOT NULL
GROUP BY 1, 2, 3
"""

COLUMN_PROFILE_SQL = """
SELECT column_name, data_type, non_null, role FROM (
  UNPIVOT (SELECT count(record_id) AS record_id, count(date) AS date, count(store_id) AS store_id,
                  count(item_id) AS item_id, count(category) AS category,
                  count(sub_category) AS sub_category, count(units_sold) AS units_sold,
                  count(revenue) AS revenue, count(avg_price) AS avg_price,
                  count(footfall) AS footfall, count(promotion_type) AS promotion_type,
                  count(promotion_discount_pct) AS promotion_discount_pct,
                  count(is_weekend) AS is_weekend, count(is_holiday) AS is_holiday,
                  count(holiday_type) AS holiday_type, count(weather_condition) AS weather_condition,
                  count(temperature_c) AS temperature_c, count(loaded_at) AS loaded_at
           FROM sales_records)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null) c
JOIN (VALUES ('record_id', 'bigint', 'numerical'), ('date', 'date', 'numerical'),
             ('store_id', 'string', 'categorical'), ('item_id', 'string', 'categorical'),
             ('category', 'string', 'categorical'), ('sub_category', 'string', 'categorical'),
             ('units_sold', 'bigint', 'numerical'), ('revenue', 'double', 'numerical'),
             ('avg_price', 'double', 'numerical'), ('footfall', 'double', 'numerical'),
             ('promotion_type', 'string', 'categorical'),
             ('promotion_discount_pct', 'double', 'numerical'), ('is_weekend', 'int', 'numerical'),
             ('is_holiday', 'int', 'numerical'), ('holiday_type', 'string', 'categorical'),
             ('weather_condition', 'string', 'categorical'), ('temperature_c', 'double', 'numerical'),
             ('loaded_at', 'timestamp', 'numerical')) t(column_name, data_type, role)
USING (column_name)
"""

DATE_COVERAGE_SQL = """
SELECT min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS distinct_dates
FROM sales_records
"""

NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) FILTER (WHERE record_id IS NULL) AS record_id,
                count(*) FILTER (WHERE date IS NULL) AS date,
                count(*) FILTER (WHERE store_id IS NULL) AS store_id,
                count(*) FILTER (WHERE item_id IS NULL) AS item_id,
                count(*) FILTER (WHERE category IS NULL) AS category,
                count(*) FILTER (WHERE sub_category IS NULL) AS sub_category,
                count(*) FILTER (WHERE units_sold IS NULL) AS units_sold,
                count(*) FILTER (WHERE revenue IS NULL) AS revenue,
                count(*) FILTER (WHERE avg_price IS NULL) AS avg_price,
                count(*) FILTER (WHERE footfall IS NULL) AS footfall,
                count(*) FILTER (WHERE promotion_type IS NULL) AS promotion_type,
                count(*) FILTER (WHERE promotion_discount_pct IS NULL) AS promotion_discount_pct,
                count(*) FILTER (WHERE is_weekend IS NULL) AS is_weekend,
                count(*) FILTER (WHERE is_holiday IS NULL) AS is_holiday,
                count(*) FILTER (WHERE holiday_type IS NULL) AS holiday_type,
                count(*) FILTER (WHERE weather_condition IS NULL) AS weather_condition,
                count(*) FILTER (WHERE temperature_c IS NULL) AS temperature_c,
                count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
         FROM sales_records)
ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicates
FROM (SELECT count(*) AS n FROM sales_records GROUP BY ALL_COLUMNS_PLACEHOLDER)
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join((
    "record_id", "date", "store_id", "item_id", "category", "sub_category", "units_sold",
    "revenue", "avg_price", "footfall", "promotion_type", "promotion_discount_pct",
    "is_weekend", "is_holiday", "holiday_type", "weather_condition", "temperature_c",
    "loaded_at")))

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM sales_records"""
    for c in ("units_sold", "revenue", "avg_price", "footfall", "promotion_discount_pct",
              "is_weekend", "is_holiday", "temperature_c"))

DISTINCT_LABEL_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM sales_records GROUP BY 2"
    for c in ("store_id", "category", "sub_category", "item_id", "is_weekend", "is_holiday",
              "holiday_type", "promotion_type", "weather_condition"))

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM sales_records"
    for c in ("record_id", "date", "store_id", "item_id", "category", "sub_category",
              "units_sold", "revenue", "avg_price", "footfall", "promotion_type",
              "promotion_discount_pct", "is_weekend", "is_holiday", "holiday_type",
              "weather_condition", "temperature_c", "loaded_at"))

ITEM_HISTORY_DEPTH_SQL = """
SELECT count(*) AS items, avg(days) AS mean, stddev_samp(days) AS std, min(days) AS min,
       quantile_cont(days, 0.25) AS p25, quantile_cont(days, 0.5) AS p50,
       quantile_cont(days, 0.75) AS p75, max(days) AS max
FROM (SELECT item_id, count(DISTINCT date) AS days FROM sales_records
      WHERE item_id IS NOT NULL AND date IS NOT NULL GROUP BY item_id)
"""

UNITS_HISTOGRAM_SQL = """
WITH r0 AS (SELECT CAST(min(units_sold) AS DOUBLE) AS lo0, CAST(max(units_sold) AS DOUBLE) AS hi0
            FROM sales_records WHERE units_sold IS NOT NULL),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT lo, (hi - lo) / 50.0 AS width FROM r),
c AS (SELECT least(CAST(floor((CAST(units_sold AS DOUBLE) - w.lo) / w.width) AS INTEGER) + 1, 50) AS bin,
             count(*) AS n
      FROM sales_records, w WHERE units_sold IS NOT NULL GROUP BY 1),
b AS (SELECT CAST(unnest(range(1, 51)) AS INTEGER) AS bin)
SELECT b.bin, w.lo + (b.bin - 1) * w.width AS lower, w.lo + b.bin * w.width AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN w LEFT JOIN c ON b.bin = c.bin
"""
