"""Demand-driver analysis over raw sales records: trends, seasonality, effects, rankings.

Every report reads the raw records (repeated rows counted each time), so days
without sales do not dilute the means. Each is one grouped aggregate with
partial aggregation before its shuffle; a hot item or label only adds to a
map-side partial sum. Rankings number the small aggregated result, never the
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.calendar import day_of_week
from tillcast.functions.stats import pearson, ratio


def units_total() -> Column:
    """Sum of non-null units, 0 when all are null."""
    return F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint")


def mean_units_by(sales: DataFrame, col: str) -> DataFrame:
    """records (non-null units) and mean units per non-null value of ``col``."""
    return sales.where(F.col(col).isNotNull()).groupBy(col).agg(
        F.count("units_sold").alias("records"),
        F.avg("units_sold").alias("mean_units"))


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small aggregated result 1..n in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def daily_sales_trend(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count("*").alias("records"), units_total().alias("units"))


def monthly_seasonality(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("date").isNotNull() & F.col("units_sold").isNotNull())
    return rows.groupBy(F.month("date").cast("int").alias("month")).agg(
        F.count("*").alias("records"), F.avg("units_sold").alias("mean_units"))


def weekend_effect(sales: DataFrame) -> DataFrame:
    return mean_units_by(sales, "is_weekend")


def holiday_effect(sales: DataFrame) -> DataFrame:
    return mean_units_by(sales, "is_holiday")


def weather_effect(sales: DataFrame) -> DataFrame:
    return mean_units_by(sales, "weather_condition")


def holiday_type_ranking(sales: DataFrame) -> DataFrame:
    """Rank 1 is the highest mean; ties by holiday type in binary order."""
    return ranked(mean_units_by(sales, "holiday_type"),
                  [F.col("mean_units").desc_nulls_last(), F.col("holiday_type")])


def promotion_effect(sales: DataFrame) -> DataFrame:
    """Mean and exact median units per promotion type (labels as stored)."""
    rows = sales.where(F.col("promotion_type").isNotNull() & F.col("units_sold").isNotNull())
    return rows.groupBy("promotion_type").agg(
        F.count("*").alias("records"),
        F.avg("units_sold").alias("mean_units"),
        F.percentile(F.col("units_sold"), F.lit(0.5)).alias("median_units"))


def driver_correlation(sales: DataFrame, driver: str) -> DataFrame:
    both = F.col(driver).isNotNull() & F.col("units_sold").isNotNull()
    return sales.agg(F.count(F.when(both, 1)).alias("pairs"),
                     pearson(driver, "units_sold").alias("correlation"))


def price_units_correlation(sales: DataFrame) -> DataFrame:
    return driver_correlation(sales, "avg_price")


def footfall_units_correlation(sales: DataFrame) -> DataFrame:
    return driver_correlation(sales, "footfall")


def scatter_points(sales: DataFrame, x: str, y: str = "units_sold") -> DataFrame:
    """Weighted points: one row per distinct (x, y) with its row count."""
    rows = sales.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return rows.groupBy(F.col(x).cast("double").alias("x"), F.col(y)).agg(
        F.count("*").alias("points"))


def driver_units_points(sales: DataFrame, drivers: tuple[str, ...] = ("avg_price", "footfall")) -> DataFrame:
    """The tables behind units-vs-driver scatter charts, one block per driver."""
    out = None
    for d in drivers:
        part = scatter_points(sales, d).select(F.lit(d).alias("driver"), "x", "units_sold", "points")
        out = part if out is None else out.unionByName(part)
    return out


def category_mean_ranking(sales: DataFrame) -> DataFrame:
    """Rank 1 is the lowest mean; ties by category."""
    return ranked(mean_units_by(sales, "category"),
                  [F.col("mean_units").asc_nulls_last(), F.col("category")])


def category_totals(sales: DataFrame) -> DataFrame:
    """Rank 1 is the highest total; ties by category."""
    totals = sales.where(F.col("category").isNotNull()).groupBy("category").agg(
        units_total().alias("units"))
    return ranked(totals, [F.col("units").desc(), F.col("category")])


def sub_category_totals(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("sub_category").isNotNull()).groupBy("sub_category").agg(
        units_total().alias("units"))


def item_totals_by_category(sales: DataFrame) -> DataFrame:
    """One grouped aggregate in place of a loop over categories."""
    rows = sales.where(F.col("category").isNotNull() & F.col("item_id").isNotNull())
    return rows.groupBy("category", "item_id").agg(units_total().alias("units"))


def label_codes(sales: DataFrame, col: str) -> DataFrame:
    """Zero-based code per distinct non-null label in binary order; null is -1.

    Codes number the distinct labels (a small table), not the rows.
    """
    labels = sales.select(F.col(col).alias("label")).distinct()
    coded = labels.where(F.col("label").isNotNull()).withColumn(
        "code", (F.row_number().over(Window.orderBy("label")) - 1).cast("int"))
    nulls = labels.where(F.col("label").isNull()).select("label", F.lit(-1).alias("code"))
    return coded.unionByName(nulls)


def category_codes(sales: DataFrame, cols: tuple[str, ...] = ("category", "weather_condition")) -> DataFrame:
    out = None
    for c in cols:
        part = label_codes(sales, c).select(F.lit(c).alias("column_name"), "label", "code")
        out = part if out is None else out.unionByName(part)
    return out


def weather_category_points(sales: DataFrame) -> DataFrame:
    """Points of units against weather and category codes, labels beside the codes.

    Rows are pre-aggregated per (weather, category, units) before the small
    code tables are attached, so the code join touches distinct triples only.
    """
    rows = sales.where(F.col("units_sold").isNotNull())
    triples = rows.groupBy("weather_condition", "category", "units_sold").agg(
        F.count("*").alias("points"))
    w = label_codes(sales, "weather_condition").select(
        F.col("label").alias("weather_condition"), F.col("code").alias("weather_code"))
    c = label_codes(sales, "category").select(
        F.col("label").alias("category"), F.col("code").alias("category_code"))
    joined = (triples
              .join(w, triples["weather_condition"].eqNullSafe(w["weather_condition"]), "left")
              .drop(w["weather_condition"])
              .join(c, triples["category"].eqNullSafe(c["category"]), "left")
              .drop(c["category"]))
    return joined.groupBy("weather_code", "category_code", "weather_condition", "category",
                          "units_sold").agg(F.sum("points").alias("points"))


def top_items_per_store(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling items of each store; ties by item_id. A top-k report."""
    rows = sales.where(F.col("store_id").isNotNull() & F.col("item_id").isNotNull())
    totals = rows.groupBy("store_id", "item_id").agg(units_total().alias("units"))
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc(), F.col("item_id"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("store_id", "rank", "item_id", "units"))


def promo_lift_by_category(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("category").isNotNull() & F.col("units_sold").isNotNull()
                       & F.col("promotion_discount_pct").isNotNull())
    d = F.col("promotion_discount_pct")
    out = rows.groupBy("category").agg(
        F.avg(F.when(d > 0, F.col("units_sold"))).alias("promo_mean"),
        F.avg(F.when(d == 0, F.col("units_sold"))).alias("base_mean"))
    return out.withColumn("lift", ratio(F.col("promo_mean"), F.col("base_mean")))


def promo_lift_by_store_week(sales: DataFrame) -> DataFrame:
    """Per store and ISO week: mean units with and without a discount, and their ratio.

    The week is the ISO year and week of the sales day (``yyyy-Www``), so the
    days around New Year fall in the week they belong to.
    """
    rows = sales.where(F.col("store_id").isNotNull() & F.col("date").isNotNull()
                       & F.col("units_sold").isNotNull() & F.col("promotion_discount_pct").isNotNull())
    d = F.col("promotion_discount_pct")
    thursday = F.date_add("date", F.lit(3) - F.weekday("date"))
    week = F.format_string("%d-W%02d", F.year(thursday), F.weekofyear("date"))
    out = rows.groupBy("store_id", week.alias("iso_week")).agg(
        F.count(F.when(d > 0, 1)).alias("promo_records"),
        F.avg(F.when(d > 0, F.col("units_sold"))).alias("promo_mean"),
        F.avg(F.when(d == 0, F.col("units_sold"))).alias("base_mean"))
    return out.withColumn("lift", ratio(F.col("promo_mean"), F.col("base_mean")))


def weekday_profile_by_store(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("store_id").isNotNull() & F.col("date").isNotNull())
    per = rows.groupBy("store_id", day_of_week("date").alias("day_of_week")).agg(
        units_total().alias("units"))
    week = Window.partitionBy("store_id")
    return per.withColumn("share", ratio(F.col("units"), F.sum("units").over(week)))


def item_price_correlation(sales: DataFrame) -> DataFrame:
    both = F.col("avg_price").isNotNull() & F.col("units_sold").isNotNull()
    return sales.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.when(both, 1)).alias("pairs"),
        pearson("avg_price", "units_sold").alias("correlation"))


def category_month_growth(sales: DataFrame, base_year: int = 2024, year: int = 2025) -> DataFrame:
    rows = sales.where(F.col("category").isNotNull() & F.col("date").isNotNull()
                       & F.year("date").isin(base_year, year))
    y = F.year("date")
    u = F.col("units_sold")
    out = rows.groupBy("category", F.month("date").cast("int").alias("month")).agg(
        F.coalesce(F.sum(F.when(y == base_year, u)), F.lit(0)).cast("bigint").alias(f"units_{base_year}"),
        F.coalesce(F.sum(F.when(y == year, u)), F.lit(0)).cast("bigint").alias(f"units_{year}"))
    return out.withColumn("growth", ratio(F.col(f"units_{year}"), F.col(f"units_{base_year}")) - 1)


def store_region_totals(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Units and revenue by region, format and month; records of unknown stores left out.

    Records are pre-aggregated per (store, month) before the store master is
    joined, so the join sees one row per store and month.
    """
    per_store = sales.where(F.col("date").isNotNull() & F.col("store_id").isNotNull()).groupBy(
        "store_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("units_sold").alias("units"), F.sum("revenue").alias("revenue"))
    joined = per_store.join(stores.select("store_id", "region", "format"), "store_id")
    return joined.groupBy("region", "format", "month").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("store_id").alias("stores"))
