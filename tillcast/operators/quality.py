"""Data-quality checks and repairs of the sales records and their masters.

Duplicates, resends, late arrivals, rule violations, orphan keys, category
drift, sales after closure, series activity and zero-sale runs. Checks that
join to a master table pre-aggregate the records to one row per key first,
so the join touches distinct keys, not raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.config import SERIES_KEYS
from tillcast.functions.calendar import day_number
from tillcast.functions.stats import ratio
from tillcast.operators.profile import gather_equal_rows

# Labels that tills spell with varying case and outer spaces.
SPELLED_LABELS = ("category", "sub_category", "promotion_type", "holiday_type", "weather_condition")


def remove_exact_duplicates(sales: DataFrame) -> DataFrame:
    """One row per distinct whole row (nulls equal); resends with other content stay."""
    return gather_equal_rows(sales).dropDuplicates()


def latest_versions(sales: DataFrame) -> DataFrame:
    """Per record_id the rows with the greatest loaded_at, one row per id.

    conflict is true when those latest rows differ; the row kept is then the
    one with the largest units_sold (nulls lowest, remaining ties broken by
    the row's other values). The largest and the smallest row of each load
    time tell whether they differ, so copies are never gathered and a record
    id repeated across a large share of the table is reduced before its shuffle.
    """
    others = [c for c in sales.columns if c not in ("record_id", "units_sold", "loaded_at")]
    row = F.struct("units_sold", *others)
    loads = sales.groupBy("record_id", "loaded_at").agg(F.max(row).alias("row"), F.min(row).alias("least"))
    best = loads.groupBy("record_id").agg(F.max(F.struct(
        "loaded_at", "row", (~F.col("row").eqNullSafe(F.col("least"))).alias("conflict"))).alias("last"))
    kept = {"record_id": F.col("record_id"), "loaded_at": F.col("last.loaded_at")}
    return best.select(*[kept.get(c, F.col(f"last.row.{c}")).alias(c) for c in sales.columns], "last.conflict")


def merged_records(sales: DataFrame) -> DataFrame:
    """One row per record_id, merged from its latest rows, with label spellings unified.

    Every column takes its largest non-null value among the rows with the greatest loaded_at; NaN counts
    as null. ``copies`` counts all rows of the record and ``versions`` its distinct load times.
    """
    def unified(c: str) -> Column:
        if c in SPELLED_LABELS:
            text = F.lower(F.trim(c))
            unset = ("", "none") if c == "promotion_type" else ("",)
            return F.when(~text.isin(*unset), text)
        return F.when(~F.isnan(c), F.col(c)) if sales.schema[c].dataType == T.DoubleType() else F.col(c)

    merged = [c for c in sales.columns if c not in ("record_id", "loaded_at")]
    loads = sales.groupBy("record_id", "loaded_at").agg(
        F.struct(*[F.max(unified(c)).alias(c) for c in merged]).alias("row"), F.count("*").alias("copies"))
    records = loads.groupBy("record_id").agg(
        F.max(F.struct("loaded_at", "row")).alias("last"),
        F.sum("copies").alias("copies"), F.count("loaded_at").alias("versions"))
    kept = {"record_id": F.col("record_id"), "loaded_at": F.col("last.loaded_at"),
            "promotion_type": F.coalesce("last.row.promotion_type", F.lit("no_promotion"))}
    return records.select(*[kept.get(c, F.col(f"last.row.{c}")).alias(c) for c in sales.columns],
                          "copies", "versions")


def unusual_records(sales: DataFrame, limit: float = 10.0) -> DataFrame:
    """Records whose units lie more than ``limit`` spreads from their item's median.

    The spread is the median distance from the median, at least 1. Both come from counts per item and
    units, and only the unusual (item, units) pairs are joined back to the records.
    """
    known = sales.where(F.col("item_id").isNotNull() & F.col("units_sold").isNotNull())
    counts = known.groupBy("item_id", "units_sold").agg(F.count("*").alias("n"))
    item = Window.partitionBy("item_id")
    distance = F.abs(F.col("units_sold") - F.col("median_units"))
    scored = (counts
              .withColumn("median_units", F.percentile("units_sold", F.lit(0.5), F.col("n")).over(item))
              .withColumn("distance", distance)
              .withColumn("spread", F.greatest(F.percentile("distance", F.lit(0.5), F.col("n")).over(item), F.lit(1.0)))
              .withColumn("score", (F.col("units_sold") - F.col("median_units")) / F.col("spread")))
    unusual = scored.where(F.abs("score") > limit).drop("n", "distance")
    return known.join(unusual, ["item_id", "units_sold"]).select(
        "record_id", "item_id", "store_id", "date", "units_sold", "median_units", "spread", "score")


def record_id_conflicts(sales: DataFrame) -> DataFrame:
    """Record ids seen with two or more distinct rows, with their copies and unit values.

    Copies are counted per distinct row first, then summarised per record id.
    """
    rows = gather_equal_rows(sales).groupBy(*sales.columns).agg(F.count("*").alias("_copies"))
    per = rows.groupBy("record_id").agg(
        F.count("*").alias("versions"),
        F.sum("_copies").cast("bigint").alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.array_sort(F.collect_set("units_sold")).alias("units_values"))
    return per.where(F.col("versions") >= 2)


def lateness_days(loaded_at: str = "loaded_at", date: str = "date") -> Column:
    """Days between the sales day and the UTC date the record landed."""
    load_day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(loaded_at)))
    return F.datediff(load_day, F.col(date))


def utc_date(ts: str) -> Column:
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(ts)))


def late_arrival_report(sales: DataFrame) -> DataFrame:
    lag = lateness_days()
    band = (F.when(lag <= 1, "0-1").when(lag <= 7, "2-7").when(lag <= 30, "8-30").otherwise("31+"))
    rows = sales.where(F.col("date").isNotNull())
    return rows.groupBy(utc_date("loaded_at").alias("load_date"), band.alias("band")).agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units"),
        F.min("date").alias("oldest_date"))


VALIDITY_RULES = (
    "null_key", "negative_units", "nonpositive_price", "discount_out_of_range",
    "discount_without_promotion", "bad_flag", "weekend_mismatch",
)


def rule_conditions() -> dict[str, Column]:
    d = F.col("promotion_discount_pct")
    weekend_day = (F.weekday("date") >= 5).cast("int")
    return {
        "null_key": F.col("store_id").isNull() | F.col("item_id").isNull() | F.col("date").isNull(),
        "negative_units": F.col("units_sold") < 0,
        "nonpositive_price": F.col("avg_price") <= 0,
        "discount_out_of_range": (d < 0) | (d > 100),
        "discount_without_promotion": (d > 0) & (F.col("promotion_type") == "no_promotion"),
        "bad_flag": ~F.col("is_weekend").isin(0, 1) | ~F.col("is_holiday").isin(0, 1),
        "weekend_mismatch": F.col("is_weekend") != weekend_day,
    }


def invalid_value_counts(sales: DataFrame) -> DataFrame:
    """Records breaking each validity rule; a null never breaks a value rule."""
    conds = rule_conditions()
    row = sales.agg(*[F.count_if(F.coalesce(conds[r], F.lit(False))).alias(r) for r in VALIDITY_RULES])
    return row.unpivot([], list(VALIDITY_RULES), "rule", "rows")


def orphan_keys(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Store and item ids of the records missing from their master tables."""
    def orphans(key: str, master: DataFrame, kind: str) -> DataFrame:
        per = sales.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count("*").alias("records"),
            F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units"))
        missing = per.join(master.select(key), key, "left_anti")
        return missing.select(F.lit(kind).alias("key_type"), F.col(key).alias("key_value"),
                              "records", "units")
    return orphans("store_id", stores, "store").unionByName(orphans("item_id", products, "item"))


def normalised_label(c: Column) -> Column:
    return F.lower(F.trim(c))


def category_mismatch(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Items whose record category differs from the master after trimming and lower-casing."""
    per = sales.where(F.col("item_id").isNotNull() & F.col("category").isNotNull()).groupBy(
        "item_id", F.col("category").alias("record_category")).agg(F.count("*").alias("records"))
    master = products.where(F.col("category").isNotNull()).select(
        "item_id", F.col("category").alias("master_category"))
    joined = per.join(master, "item_id")
    return joined.where(normalised_label(F.col("record_category"))
                        != normalised_label(F.col("master_category"))).select(
        "item_id", "record_category", "master_category", "records")


def sales_after_store_close(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores with records dated after their closing day.

    Records are first reduced to (store, date) totals, which are then joined
    to the closed stores.
    """
    per_day = sales.where(F.col("store_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        "store_id", "date").agg(F.count("*").alias("records"),
                                F.sum("units_sold").alias("units"))
    closed = stores.where(F.col("closed_on").isNotNull()).select("store_id", "closed_on")
    late = per_day.join(closed, "store_id").where(F.col("date") > F.col("closed_on"))
    return late.groupBy("store_id", "closed_on").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.max("date").alias("last_date"))


def series_activity_profile(rollup: DataFrame) -> DataFrame:
    """Span, selling days, units and zero-day share of each store-item series."""
    per = rollup.groupBy(*SERIES_KEYS).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.when(F.col("units_sold") > 0, 1)).alias("selling_days"),
        F.sum("units_sold").cast("bigint").alias("units"))
    span = (F.datediff("last_date", "first_date") + 1).cast("int")
    return per.select(*SERIES_KEYS, "first_date", "last_date", span.alias("span_days"),
                      "selling_days", "units",
                      (F.lit(1.0) - ratio(F.col("selling_days"), span)).alias("zero_share"))


def longest_zero_run(reindexed: DataFrame) -> DataFrame:
    """Longest run of consecutive days without positive sales per series (gaps and islands).

    Zero days of one run share ``day_number - row_number``; runs are grouped
    on that, then reduced per series. Every series keeps a row, 0 when it
    never has a zero day.
    """
    zeros = reindexed.where(F.col("units_sold") <= 0)
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    runs = (zeros.withColumn("_island", day_number("date") - F.row_number().over(w))
            .groupBy(*SERIES_KEYS, "_island")
            .agg(F.count("*").alias("length"), F.min("date").alias("start")))
    best = runs.groupBy(*SERIES_KEYS).agg(
        F.min_by(F.struct(F.col("length"), F.col("start")),
                 F.struct((-F.col("length")).alias("neg"), F.col("start"))).alias("best"),
        F.count("*").alias("runs"))
    series = reindexed.select(*SERIES_KEYS).distinct()
    return series.join(best, list(SERIES_KEYS), "left").select(
        *SERIES_KEYS,
        F.coalesce(F.col("best.length"), F.lit(0)).cast("int").alias("longest_run"),
        F.col("best.start").alias("run_start"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"))


def product_tag_counts(products: DataFrame) -> DataFrame:
    """Distinct items per (category, tag); a tag repeated in one list counts once."""
    tagged = products.select("item_id", "category",
                             F.explode(F.array_distinct("tags")).alias("tag"))
    return tagged.groupBy("category", "tag").agg(F.count_distinct("item_id").alias("items"))

