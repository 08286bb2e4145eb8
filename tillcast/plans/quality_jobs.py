"""Data-quality jobs over the sales records and the store and product masters.

Jobs that produce a repaired table write it under a fresh run folder of the
shared root and return the written table. ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import panel as pnl
from tillcast.operators import quality as qa
from tillcast.sources.storage import run_folder, write_table
from tillcast.sources.tables import read_products, read_sales, read_stores


def remove_exact_duplicates(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the sales records without whole-row repeats and return the written table."""
    path = out_path or run_folder(spark, "dedup_sales")
    return write_table(qa.remove_exact_duplicates(read_sales(spark, data_dir)), path)


def latest_record_versions(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the current version of every record and return the written table."""
    path = out_path or run_folder(spark, "current_sales")
    return write_table(qa.latest_versions(read_sales(spark, data_dir)), path)


def clean_sales_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one merged row per record and return those with store, item and date.

    Records that lack one of them are quarantined: they lie in the folder ``complete=false`` beside the clean ones.
    """
    keyed = F.col("store_id").isNotNull() & F.col("item_id").isNotNull() & F.col("date").isNotNull()
    merged = qa.merged_records(read_sales(spark, data_dir)).withColumn("complete", keyed)
    path = out_path or run_folder(spark, "clean_sales")
    return write_table(merged, path, partition_by=["complete"]).where("complete").drop("complete")


def unusual_sales_records(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    """Records whose units are far outside what their item usually sells."""
    return qa.unusual_records(read_sales(spark, data_dir), limit)


def record_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids that occur with different content."""
    return qa.record_id_conflicts(read_sales(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records land after their sales day, by load day and lateness band."""
    return qa.late_arrival_report(read_sales(spark, data_dir))


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records breaking each basic validity rule."""
    return qa.invalid_value_counts(read_sales(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and item ids missing from the masters."""
    return qa.orphan_keys(read_sales(spark, data_dir), read_stores(spark, data_dir),
                          read_products(spark, data_dir))


def category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose record category disagrees with the product master."""
    return qa.category_mismatch(read_sales(spark, data_dir), read_products(spark, data_dir))


def sales_after_store_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales recorded at stores after their closing date."""
    return qa.sales_after_store_close(read_sales(spark, data_dir), read_stores(spark, data_dir))


def series_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, selling days, units and zero share of every store-item series."""
    return qa.series_activity_profile(pnl.daily_rollup(read_sales(spark, data_dir)))


def longest_zero_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of days without positive sales inside each series' own span."""
    return qa.longest_zero_run(pnl.reindex_series(pnl.daily_rollup(read_sales(spark, data_dir))))


def product_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue items per tag and category from the nested tag lists."""
    return qa.product_tag_counts(read_products(spark, data_dir))


def heavy_hitter_items(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of all records with an item id.

    Counts are exact: a grouped count with map-side partial aggregation, so a
    hot item costs one partial counter per task.
    """
    sales = read_sales(spark, data_dir).where(F.col("item_id").isNotNull())
    n = sales.agg(F.count("*")).scalar()
    per = sales.groupBy("item_id").agg(F.count("*").alias("records"))
    return per.select("item_id", "records", (F.col("records") / n).alias("share")).where(
        F.col("share") >= min_share)


ALL_SALES_COLUMNS = (
    "record_id, date, store_id, item_id, category, sub_category, units_sold, revenue, avg_price, "
    "footfall, promotion_type, promotion_discount_pct, is_weekend, is_holiday, holiday_type, "
    "weather_condition, temperature_c, loaded_at")

REMOVE_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM sales_records"

LATEST_RECORD_VERSIONS_SQL = f"""
WITH latest AS (
  SELECT DISTINCT * FROM sales_records s
  WHERE loaded_at = (SELECT max(loaded_at) FROM sales_records t WHERE t.record_id = s.record_id)),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY record_id) AS versions,
         row_number() OVER (PARTITION BY record_id ORDER BY units_sold DESC NULLS LAST,
           date DESC NULLS LAST, store_id DESC NULLS LAST, item_id DESC NULLS LAST,
           category DESC NULLS LAST, sub_category DESC NULLS LAST, revenue DESC NULLS LAST,
           avg_price DESC NULLS LAST, footfall DESC NULLS LAST, promotion_type DESC NULLS LAST,
           promotion_discount_pct DESC NULLS LAST, is_weekend DESC NULLS LAST,
           is_holiday DESC NULLS LAST, holiday_type DESC NULLS LAST,
           weather_condition DESC NULLS LAST, temperature_c DESC NULLS LAST) AS rn
  FROM latest)
SELECT {ALL_SALES_COLUMNS}, versions > 1 AS conflict FROM ranked WHERE rn = 1
"""

RECORD_ID_CONFLICTS_SQL = f"""
SELECT record_id, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS copies,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       list_sort(list_distinct(list(units_sold) FILTER (WHERE units_sold IS NOT NULL))) AS units_values
FROM (SELECT {ALL_SALES_COLUMNS}, count(*) AS copies FROM sales_records GROUP BY ALL)
GROUP BY record_id HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
       CASE WHEN lag <= 1 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END AS band,
       count(*) AS records, CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units, min(date) AS oldest_date
FROM (SELECT *, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date AS INTEGER) AS lag
      FROM sales_records WHERE date IS NOT NULL)
GROUP BY 1, 2
"""

INVALID_VALUE_COUNTS_SQL = """
UNPIVOT (SELECT
  count(*) FILTER (WHERE store_id IS NULL OR item_id IS NULL OR date IS NULL) AS null_key,
  count(*) FILTER (WHERE units_sold < 0) AS negative_units,
  count(*) FILTER (WHERE avg_price <= 0) AS nonpositive_price,
  count(*) FILTER (WHERE promotion_discount_pct < 0 OR promotion_discount_pct > 100) AS discount_out_of_range,
  count(*) FILTER (WHERE promotion_discount_pct > 0 AND promotion_type = 'no_promotion') AS discount_without_promotion,
  count(*) FILTER (WHERE is_weekend NOT IN (0, 1) OR is_holiday NOT IN (0, 1)) AS bad_flag,
  count(*) FILTER (WHERE is_weekend <> CAST(isodow(date) >= 6 AS INTEGER)) AS weekend_mismatch
  FROM sales_records)
ON COLUMNS(*) INTO NAME rule VALUE rows
"""

ORPHAN_KEYS_SQL = """
SELECT 'store' AS key_type, store_id AS key_value, count(*) AS records,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
FROM sales_records WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores)
GROUP BY store_id
UNION ALL
SELECT 'item', item_id, count(*), CAST(coalesce(sum(units_sold), 0) AS BIGINT)
FROM sales_records WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM products)
GROUP BY item_id
"""

CATEGORY_MISMATCH_SQL = """
SELECT s.item_id, s.category AS record_category, p.category AS master_category, count(*) AS records
FROM sales_records s JOIN products p ON s.item_id = p.item_id
WHERE s.category IS NOT NULL AND p.category IS NOT NULL
  AND lower(trim(s.category)) <> lower(trim(p.category))
GROUP BY 1, 2, 3
"""

SALES_AFTER_STORE_CLOSE_SQL = """
SELECT s.store_id, st.closed_on, count(*) AS records,
       CAST(coalesce(sum(s.units_sold), 0) AS BIGINT) AS units, max(s.date) AS last_date
FROM sales_records s JOIN stores st ON s.store_id = st.store_id
WHERE st.closed_on IS NOT NULL AND s.date > st.closed_on
GROUP BY 1, 2
"""

PRODUCT_TAG_COUNTS_SQL = """
SELECT category, tag, count(DISTINCT item_id) AS items
FROM (SELECT item_id, category, unnest(list_distinct(tags)) AS tag FROM products)
GROUP BY category, tag
"""

HEAVY_HITTER_ITEMS_SQL = """
SELECT item_id, count(*) AS records, count(*) / (SELECT count(*) FROM sales_records WHERE item_id IS NOT NULL) AS share
FROM sales_records WHERE item_id IS NOT NULL GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sales_records WHERE item_id IS NOT NULL)
"""

SERIES_ACTIVITY_PROFILE_SQL = """
SELECT store_id, item_id, min(date) AS first_date, max(date) AS last_date,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days,
       count(*) FILTER (WHERE units > 0) AS selling_days, CAST(sum(units) AS BIGINT) AS units,
       1 - count(*) FILTER (WHERE units > 0) / (max(date) - min(date) + 1) AS zero_share
FROM (SELECT store_id, item_id, date, coalesce(sum(units_sold), 0) AS units FROM sales_records
      WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY store_id, item_id
"""

LONGEST_ZERO_RUN_SQL = """
WITH r AS (SELECT store_id, item_id, date, coalesce(sum(units_sold), 0) AS units FROM sales_records
           WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT store_id, item_id, min(date) AS lo, max(date) AS hi FROM r GROUP BY 1, 2),
d AS (SELECT store_id, item_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
z AS (SELECT d.store_id, d.item_id, d.date FROM d LEFT JOIN r USING (store_id, item_id, date)
      WHERE coalesce(r.units, 0) <= 0),
i AS (SELECT store_id, item_id, date,
             (date - DATE '1970-01-01') - row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS island
      FROM z),
runs AS (SELECT store_id, item_id, island, count(*) AS len, min(date) AS start FROM i GROUP BY 1, 2, 3),
best AS (SELECT store_id, item_id, arg_min(start, (-len, start)) AS run_start, max(len) AS longest,
                count(*) AS runs FROM runs GROUP BY 1, 2)
SELECT s.store_id, s.item_id, CAST(coalesce(best.longest, 0) AS INTEGER) AS longest_run,
       best.run_start, CAST(coalesce(best.runs, 0) AS BIGINT) AS runs
FROM s LEFT JOIN best USING (store_id, item_id)
"""

CLEAN_SALES_HISTORY_SQL = """
WITH s AS (
  SELECT * REPLACE (
    nullif(lower(trim(category, ' ')), '') AS category, nullif(lower(trim(sub_category, ' ')), '') AS sub_category,
    nullif(nullif(lower(trim(promotion_type, ' ')), ''), 'none') AS promotion_type,
    nullif(lower(trim(holiday_type, ' ')), '') AS holiday_type,
    nullif(lower(trim(weather_condition, ' ')), '') AS weather_condition,
    nullif(revenue, 'nan'::DOUBLE) AS revenue, nullif(avg_price, 'nan'::DOUBLE) AS avg_price,
    nullif(footfall, 'nan'::DOUBLE) AS footfall, nullif(temperature_c, 'nan'::DOUBLE) AS temperature_c,
    nullif(promotion_discount_pct, 'nan'::DOUBLE) AS promotion_discount_pct)
  FROM sales_records),
c AS (SELECT record_id, max(loaded_at) AS last, count(*) AS copies, count(DISTINCT loaded_at) AS versions
      FROM s GROUP BY record_id),
m AS (
  SELECT s.record_id, max(date) AS date, max(store_id) AS store_id, max(item_id) AS item_id,
         max(category) AS category, max(sub_category) AS sub_category, max(units_sold) AS units_sold,
         max(revenue) AS revenue, max(avg_price) AS avg_price, max(footfall) AS footfall,
         coalesce(max(promotion_type), 'no_promotion') AS promotion_type,
         max(promotion_discount_pct) AS promotion_discount_pct, max(is_weekend) AS is_weekend,
         max(is_holiday) AS is_holiday, max(holiday_type) AS holiday_type,
         max(weather_condition) AS weather_condition, max(temperature_c) AS temperature_c,
         max(loaded_at) AS loaded_at, any_value(copies) AS copies, any_value(versions) AS versions
  FROM s JOIN c ON s.record_id = c.record_id AND s.loaded_at = c.last GROUP BY s.record_id)
SELECT * FROM m WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date IS NOT NULL
"""

UNUSUAL_SALES_RECORDS_SQL = """
WITH s AS (SELECT * FROM sales_records WHERE item_id IS NOT NULL AND units_sold IS NOT NULL),
m AS (SELECT *, median(units_sold) OVER (PARTITION BY item_id) AS median_units FROM s),
d AS (SELECT *, greatest(median(abs(units_sold - median_units)) OVER (PARTITION BY item_id), 1.0) AS spread FROM m)
SELECT record_id, item_id, store_id, date, units_sold, median_units, spread,
       (units_sold - median_units) / spread AS score
FROM d WHERE abs((units_sold - median_units) / spread) > 10
"""
