"""Demand patterns of items and series: ABC/XYZ classes and forecasts from the week's shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.config import SERIES_KEYS
from tillcast.functions.stats import ratio
from tillcast.operators.panel import date_bounds, expand_series
from tillcast.operators.ranking import with_running_totals

SMOOTHINGS = (0.1, 0.3, 0.5)
SAME_ERROR = 1e-6


def weekly_units(sales: DataFrame) -> DataFrame:
    """Units per item and week; weeks are named by their Monday."""
    monday = F.date_sub("date", F.weekday("date"))
    return sales.where(F.col("item_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        "item_id", monday.alias("week")).agg(F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units"))


def demand_classes(weekly: DataFrame) -> DataFrame:
    """Class items by share of units (A, B, C) and by steadiness of weekly demand (X, Y, Z).

    Weeks without sales count as 0 for every item. Items that sold nothing are C and have no rank.
    Pass stored weekly units: they are read several times.
    """
    weeks = weekly.agg((F.datediff(F.max("week"), F.min("week")) / 7 + 1).cast("int")).scalar()
    exact = F.col("units").cast("decimal(19,0)")
    items = weekly.groupBy("item_id").agg(F.sum("units").alias("units"), F.sum(exact * exact).alias("squares"))
    sold = items.where("units > 0").withColumn("one", F.lit(1))
    total = sold.agg(F.sum("units")).scalar()
    ranked = with_running_totals(sold, [F.col("units").desc(), F.col("item_id")], {"rank": "one", "up_to": "units"})

    units = F.col("units").cast("double")
    spread = (F.col("squares") * weeks).cast("double") - units * units
    variation = F.when(weeks > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (weeks - 1) * weeks) / units)
    before = ratio(F.col("up_to") - F.col("units"), total)
    classed = ranked.select(
        "item_id", "units", F.col("rank").cast("int").alias("rank"),
        ratio(F.col("up_to"), total).alias("cumulative_share"),
        F.when(before < 0.8, "A").when(before < 0.95, "B").otherwise("C").alias("abc"),
        variation.alias("weekly_cv")).withColumn(
        "xyz", F.when(F.col("weekly_cv") <= 0.5, "X").when(F.col("weekly_cv") <= 1, "Y")
        .when(F.col("weekly_cv").isNotNull(), "Z"))
    unsold = items.where("units <= 0").select("item_id", "units", F.lit("C").alias("abc"))
    return classed.unionByName(unsold, allowMissingColumns=True)


def smoothed_level(days: Column, smoothing: float) -> Column:
    """Level after the last day, and summed squared errors of each level as a forecast of the next day."""
    start = F.struct(days[0]["units_sold"].cast("double").alias("level"), F.lit(0.0).alias("error"))

    def step(state: Column, day: Column) -> Column:
        miss = day["units_sold"] - state["level"]
        return F.struct((state["level"] + F.lit(smoothing) * miss).alias("level"),
                        (state["error"] + miss * miss).alias("error"))

    return F.aggregate(F.slice(days, 2, F.size(days)), start, step)


def weekday_forecast(rollup: DataFrame, days: int = 14) -> DataFrame:
    """Forecast every series for the days after the data ends, one smoothed level per weekday.

    Each series takes the smoothing with the smallest error, the weakest one on a tie. A series has one value
    per day of its span, so the arrays folded here are bounded by the span. Pass a stored rollup.
    """
    last = date_bounds(rollup)[1]
    daily = expand_series(rollup, (F.col("date"), last), filled=())
    weekdays = daily.groupBy(*SERIES_KEYS, F.weekday("date").alias("weekday")).agg(
        F.sort_array(F.collect_list(F.struct("date", "units_sold"))).alias("days")).select(
        *SERIES_KEYS, "weekday", *[smoothed_level(F.col("days"), a).alias(f"fit_{i}") for i, a in enumerate(SMOOTHINGS)])
    series = weekdays.groupBy(*SERIES_KEYS).agg(F.array(*[
        F.struct(F.lit(a).alias("smoothing"), F.sum(f"fit_{i}.error").alias("error"),
                 F.map_from_entries(F.collect_list(F.struct("weekday", f"fit_{i}.level"))).alias("levels"))
        for i, a in enumerate(SMOOTHINGS)]).alias("fits"))
    smallest = F.array_min(F.transform("fits", lambda f: f["error"]))
    best = F.filter("fits", lambda f: f["error"] <= smallest + SAME_ERROR)[0]
    ahead = series.select(*SERIES_KEYS, best.alias("best"), last.alias("origin_date"),
                          F.explode(F.sequence(F.lit(1), F.lit(days))).alias("horizon")).withColumn(
        "forecast_date", F.date_add("origin_date", F.col("horizon")))
    return ahead.select(
        *SERIES_KEYS, "horizon", "origin_date", "forecast_date",
        F.try_element_at("best.levels", F.weekday("forecast_date")).alias("prediction"),
        "best.smoothing", "best.error")
