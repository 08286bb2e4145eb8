"""Daily rollup, dense store-item-date panel, gap filling and the shared calendar.

Plan shape: raw records are rolled up per (store, item, date) with Spark's
partial aggregation, so a hot item is pre-aggregated before its shuffle. The
rollup is then shuffled once by (store_id, item_id). Each of its rows is
repeated up to the next date of its series, so the days of the panel are made where the
series lies, and later per-series windows need no further exchange.
A series holds at most one row per day of the span, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import CALENDAR_COLUMNS, SERIES_KEYS
from tillcast.functions.ordering import first_non_null

ROLLUP_KEYS = ("store_id", "item_id", "date")

# Values of a day without sales.
NO_SALE = {"units_sold": 0, "revenue": 0.0, "promotion_discount_pct": 0.0, "promotion_type": "no_promotion"}

PANEL_COLUMNS = (
    "date", "store_id", "item_id", "category", "sub_category", "units_sold",
    "revenue", "avg_price", "footfall", "promotion_type", "promotion_discount_pct",
    "is_weekend", "is_holiday", "holiday_type", "weather_condition",
    "temperature_c", "month",
)

FILLED_FORWARD = ("avg_price", "footfall", "category", "sub_category")


def fill_constants(df: DataFrame) -> DataFrame:
    """Missing units, revenue and discount become 0; a missing promotion type 'no_promotion'."""
    return df.fillna(NO_SALE)


def daily_rollup(sales: DataFrame, order: tuple[str, ...] = ("record_id", "loaded_at"),
                 revenue_agg: str = "max") -> DataFrame:
    """One row per (store_id, item_id, date) with the per-column rollup rules.

    Units are summed (0 when all null); revenue and the holiday flag take the
    max (revenue's rule is configurable: "max" or "sum"); price, footfall and
    discount the mean; labels and day attributes the first non-null value by
    ``order``, ties broken by the value itself. Records with a null key or
    date are dropped.
    """
    ordering = [F.col(c) for c in order]
    revenue = F.max("revenue") if revenue_agg == "max" else F.sum("revenue")
    kept = sales.where(F.col("store_id").isNotNull() & F.col("item_id").isNotNull()
                       & F.col("date").isNotNull())
    return (
        kept.groupBy(*ROLLUP_KEYS)
        .agg(
            F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
            revenue.alias("revenue"),
            F.avg("avg_price").alias("avg_price"),
            F.avg("footfall").alias("footfall"),
            F.avg("promotion_discount_pct").alias("promotion_discount_pct"),
            F.max("is_holiday").alias("is_holiday"),
            *[first_non_null(c, ordering).alias(c) for c in (
                "category", "sub_category", "is_weekend", "promotion_type",
                "holiday_type", "weather_condition", "temperature_c")],
        )
        .withColumn("month", F.month("date").cast("int"))
    )


def date_bounds(rollup: DataFrame) -> tuple[Column, Column]:
    """First and last date of the rollup as scalar subqueries."""
    span = rollup.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return span.select("first").scalar(), span.select("last").scalar()


def date_spine(rollup: DataFrame) -> DataFrame:
    """Every day from the first to the last date, inclusive; no rows for an empty rollup."""
    return rollup.agg(F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"))


def series_window() -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy("date")


def forward_backward(c: str) -> Column:
    """Last earlier non-null value (the row's own if set), else the series' first non-null."""
    w = series_window()
    ahead = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.coalesce(F.last(c, ignorenulls=True).over(ahead),
                      F.first(c, ignorenulls=True).over(whole))


def fill_forward_backward(df: DataFrame, cols: tuple[str, ...] = FILLED_FORWARD) -> DataFrame:
    """Per series, carry values forward, then fill the leading gap backward."""
    return df.withColumns({c: forward_backward(c) for c in cols})


def expand_series(rollup: DataFrame, bounds: tuple[Column, Column] | None = None,
                  filled: tuple[str, ...] = FILLED_FORWARD) -> DataFrame:
    """One row per series and day: each rollup row repeated up to the series' next date.

    A series spans its own first to last date, or ``bounds``. Added days carry no units,
    revenue or promotion; ``observed`` tells them apart. The fills and the gaps need one window over
    the rollup, so the days are made inside the series' partitioning and nothing is joined.
    """
    # With a count, adaptive execution keeps the tasks: it would merge them by the size of the rollup, not of its days.
    tasks = int(rollup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rollup = rollup.repartition(tasks, *SERIES_KEYS)
    w = series_window()
    first, last = bounds or (F.col("date"), F.col("date"))
    rows = fill_forward_backward(fill_constants(rollup), filled).withColumns({
        "from_day": F.when(F.lag("date").over(w).isNull(), first).otherwise(F.col("date")),
        "to_day": F.coalesce(F.date_sub(F.lead("date").over(w), 1), last)})
    days = rows.withColumn("day", F.explode(F.sequence("from_day", "to_day"))).withColumn(
        "observed", F.col("day") == F.col("date"))
    sold = {c: F.when(F.col("observed"), F.col(c)).otherwise(F.lit(none).cast(days.schema[c].dataType))
            for c, none in NO_SALE.items()}
    return days.withColumns({**sold, "date": F.col("day")}).drop("day", "from_day", "to_day")


def unsold_series(rollup: DataFrame, bounds: tuple[Column, Column]) -> DataFrame:
    """Every day of each store and item that never met; only their keys and the values of a day without sales."""
    pairs = rollup.select("store_id").distinct().crossJoin(rollup.select("item_id").distinct())
    tasks = int(rollup.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few pairs, but each has all days of the span
    return (pairs.join(rollup.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), "left_anti").repartition(tasks, *SERIES_KEYS)
            .select(*SERIES_KEYS, F.explode(F.sequence(*bounds)).alias("date"),
                    *[F.lit(none).cast(rollup.schema[c].dataType).alias(c) for c, none in NO_SALE.items()]))


def daily_calendar(rollup: DataFrame) -> DataFrame:
    """One row per date of the span; each attribute the first non-null value by (store_id, item_id).

    Grid cells without sales are null, so only sold cells can supply a value;
    dates without any sale get nulls.
    """
    order = [F.col("store_id"), F.col("item_id")]
    per_date = rollup.groupBy("date").agg(
        *[first_non_null(c, order).alias(c) for c in CALENDAR_COLUMNS])
    return date_spine(rollup).join(per_date, "date", "left").select(
        "date", *CALENDAR_COLUMNS)


def attach_calendar(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replace the calendar columns on every row with the date's shared values.

    The calendar has one row per day of the span, so its size is bounded by
    the date range, not by the data; it is broadcast.
    """
    return panel.drop(*CALENDAR_COLUMNS).join(F.broadcast(calendar), "date", "left")


def dense_panel(rollup: DataFrame, unsold: bool = True) -> DataFrame:
    """Every day of every store and item, gaps filled per series, with the shared calendar.

    Without ``unsold``, pairs that never had a sale are left out. Pass a stored rollup: it is read several times.
    """
    bounds = date_bounds(rollup)
    panel = expand_series(rollup, bounds).drop("observed", *CALENDAR_COLUMNS)
    if unsold:
        panel = panel.unionByName(unsold_series(rollup, bounds), allowMissingColumns=True)
    return attach_calendar(panel, daily_calendar(rollup)).select(*PANEL_COLUMNS)


def recent_rollup(rollup: DataFrame, days: int) -> DataFrame:
    """The last ``days`` + 1 days of the rollup, and what each series carries into them.

    The day before holds the last price, footfall and category of every series sold earlier. Features of the last date that look back
    no further come out as from the whole history.
    """
    start = rollup.agg(F.date_sub(F.max("date"), days)).scalar()
    earlier = rollup.where(F.col("date") < start).groupBy(*SERIES_KEYS).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in FILLED_FORWARD])
    return rollup.where(F.col("date") >= start).unionByName(earlier.withColumn("date", F.date_sub(start, 1)), allowMissingColumns=True)


def reindex_series(rollup: DataFrame) -> DataFrame:
    """Fill missing days inside each series between its own first and last date."""
    return expand_series(rollup, filled=("avg_price", "footfall")).select(
        "store_id", "item_id", "date", "observed",
        "units_sold", "revenue", "avg_price", "footfall", "promotion_type")
