"""Jobs that guide planning: demand classes, forecasts without a fitted model, what errors cost, when to retrain.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions.calendar import day_number
from tillcast.functions.stats import ratio
from tillcast.operators import demand, drift
from tillcast.operators import evaluation as ev
from tillcast.operators import panel as pnl
from tillcast.operators import split
from tillcast.plans.baseline_jobs import NAIVE_LONG_SQL, TEST_ROWS_SQL, holdout_features
from tillcast.plans.panel_jobs import FEATURE_TABLE_SQL, build_features
from tillcast.sources.storage import materialize
from tillcast.sources.tables import read_item_costs, read_sales

MICROS_PER_DAY = 86_400_000_000


def item_demand_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class by share of units and XYZ class by steadiness of weekly demand, per item."""
    return demand.demand_classes(materialize(demand.weekly_units(read_sales(spark, data_dir))))


def forecast_two_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units of every series for the 14 days after the data ends, from its own week pattern."""
    rollup = pnl.daily_rollup(read_sales(spark, data_dir)).select(*pnl.ROLLUP_KEYS, *pnl.NO_SALE)
    return demand.weekday_forecast(materialize(rollup))


def feature_drift_report(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """How far each model feature moved between the training and the test period."""
    features = materialize(build_features(read_sales(spark, data_dir), cfg, columns=("date", *cfg.features)))
    in_test = day_number("date") > split.cutoff_value(features, cfg.split_fraction)
    return drift.feature_drift(features.withColumn("in_test", in_test), cfg.features)


def as_known_backtest(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The naive forecast's error with only the records that had landed by each forecast day, and in hindsight."""
    sales = read_sales(spark, data_dir)
    forecast_day_end = (F.unix_date("date") + cfg.naive_lag + 1).cast("bigint") * MICROS_PER_DAY
    known = sales.where(F.unix_micros("loaded_at") < forecast_day_end).groupBy(*cfg.keys, "date").agg(
        F.sum("units_sold").alias("known_units")).withColumn("date", F.date_add("date", cfg.naive_lag))
    hindsight = F.col(f"units_sold_lag_{cfg.naive_lag}")
    columns = (*cfg.keys, "date", f"units_sold_lag_{cfg.naive_lag}", *cfg.targets)
    rows = build_features(sales, cfg, columns=columns).select(*columns).join(
        known, [*cfg.keys, "date"], "left").withColumn("known_units", F.coalesce("known_units", F.lit(0)))
    rows = rows.withColumn("differs", F.col("known_units") != hindsight)
    errors = materialize(ev.daily_errors(
        rows, {"known": [F.col("known_units")] * cfg.horizon, "hindsight": ev.naive_lag(cfg)}, ("differs",)))

    def wape(model: str):
        of_model = F.col("model") == model
        return ratio(F.sum(F.when(of_model, F.col("abs_error"))), F.sum(F.when(of_model, F.col("actual_total"))))

    once = F.col("model") == "known"
    return ev.errors_after(errors, cfg.split_fraction).groupBy("horizon").agg(
        F.sum(F.when(once, F.col("rows"))).alias("rows"),
        F.coalesce(F.sum(F.when(once & F.col("differs"), F.col("rows"))), F.lit(0)).alias("changed"),
        wape("known").alias("known_wape"), wape("hindsight").alias("hindsight_wape"))


def cost_periods(costs: DataFrame) -> DataFrame:
    """The cost of each item from ``valid_from`` to before ``valid_to``; later entries of a day replace earlier ones."""
    usable = costs.where((F.col("unit_cost") > 0) & ~F.isnan("unit_cost"))
    days = usable.groupBy("item_id", "valid_from").agg(
        F.max(F.struct("recorded_at", "cost_id", "unit_cost"))["unit_cost"].alias("unit_cost"))
    following = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
    return days.withColumn("valid_to", following)


def forecast_error_cost(spark: SparkSession, data_dir: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Money tied up by over-forecasts and margin lost by under-forecasts of the naive forecast, per item.

    Errors are summed per item and target day before costs are looked up.
    """
    test = holdout_features(spark, data_dir, cfg, keep=("avg_price",))
    long = ev.long_targets(test, cfg.horizon, keep=("avg_price", f"units_sold_lag_{cfg.naive_lag}"))
    over = F.col(f"units_sold_lag_{cfg.naive_lag}") - F.col("actual")
    short = F.greatest(-over, F.lit(0))
    daily = long.groupBy("item_id", F.date_add("date", F.col("horizon")).alias("day")).agg(
        F.count("*").alias("pairs"), F.sum(F.greatest(over, F.lit(0))).alias("excess"),
        F.sum(short).alias("short"), F.sum(short * F.col("avg_price")).alias("short_value"),
        F.sum(F.col("actual") * F.col("avg_price")).alias("value"))
    periods = cost_periods(read_item_costs(spark, data_dir)).withColumnRenamed("item_id", "cost_item")
    valid = ((F.col("item_id") == F.col("cost_item")) & (F.col("day") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
    priced = daily.join(periods, valid, "left")
    cost = F.col("unit_cost")
    sums = priced.groupBy("item_id").agg(
        F.sum("pairs").alias("pairs"),
        F.coalesce(F.sum(F.when(cost.isNull(), F.col("pairs"))), F.lit(0)).alias("uncosted"),
        F.coalesce(F.sum(F.col("excess") * cost), F.lit(0.0)).alias("excess_cost"),
        F.coalesce(F.sum(F.when(cost.isNotNull(), F.col("short_value") - F.col("short") * cost)), F.lit(0.0))
        .alias("lost_margin"),
        F.sum(F.when(cost.isNotNull(), F.col("value"))).alias("value"))
    return sums.withColumn("error_share", ratio(F.col("excess_cost") + F.col("lost_margin"), F.col("value"))).drop("value")


ITEM_DEMAND_CLASSES_SQL = """
WITH s AS (SELECT item_id, date_trunc('week', date) AS week, coalesce(units_sold, 0) AS units
           FROM sales_records WHERE item_id IS NOT NULL AND date IS NOT NULL),
w AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM s),
i AS (SELECT item_id, CAST(sum(units) AS BIGINT) AS units FROM s GROUP BY item_id),
v AS (
  SELECT item_id, stddev_samp(weekly) / avg(weekly) AS weekly_cv FROM (
    SELECT i.item_id, w.week, coalesce(sum(s.units), 0) AS weekly
    FROM i CROSS JOIN w LEFT JOIN s ON s.item_id = i.item_id AND s.week = w.week GROUP BY i.item_id, w.week)
  GROUP BY item_id),
r AS (
  SELECT item_id, units, row_number() OVER o AS rank, sum(units) OVER o AS up_to, sum(units) OVER () AS total
  FROM i WHERE units > 0 WINDOW o AS (ORDER BY units DESC, item_id ROWS UNBOUNDED PRECEDING))
SELECT i.item_id, i.units, CAST(r.rank AS INTEGER) AS rank, r.up_to / r.total AS cumulative_share,
       CASE WHEN r.rank IS NULL THEN 'C' WHEN (r.up_to - r.units) / r.total < 0.8 THEN 'A'
            WHEN (r.up_to - r.units) / r.total < 0.95 THEN 'B' ELSE 'C' END AS abc,
       CASE WHEN r.rank IS NOT NULL THEN v.weekly_cv END AS weekly_cv,
       CASE WHEN r.rank IS NULL OR v.weekly_cv IS NULL THEN NULL WHEN v.weekly_cv <= 0.5 THEN 'X'
            WHEN v.weekly_cv <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM i JOIN v USING (item_id) LEFT JOIN r USING (item_id)
"""

FEATURE_DRIFT_REPORT_SQL = f"""
WITH t AS (SELECT * FROM ({FEATURE_TABLE_SQL})),
q AS (SELECT quantile_cont(CAST(date - DATE '1970-01-01' AS DOUBLE), 0.8) AS q FROM t),
names AS (SELECT unnest({list(DEFAULT_CONFIG.features)!r}) AS feature, unnest(range(1, 24)) AS position),
u AS (
  SELECT (date - DATE '1970-01-01') > q AS in_test, unnest({list(DEFAULT_CONFIG.features)!r}) AS feature,
         round(unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in DEFAULT_CONFIG.features)}]), 6) AS v
  FROM t, q),
c AS (SELECT feature, v, 10 * rank_up AS reached, n FROM (
  SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS rank_up,
         count(*) OVER (PARTITION BY feature) AS n FROM u WHERE NOT in_test)),
e AS (SELECT DISTINCT feature, edge FROM (
  SELECT feature, k, min(v) AS edge FROM c, range(1, 10) r(k) WHERE reached >= k * n GROUP BY feature, k)),
b AS (SELECT u.feature, u.v, u.in_test, (SELECT count(*) FROM e WHERE e.feature = u.feature AND e.edge < u.v) AS bin
      FROM (SELECT feature, v, in_test FROM u) u),
g AS (SELECT feature, bin,
             greatest(count(*) FILTER (NOT in_test) / sum(count(*) FILTER (NOT in_test)) OVER (PARTITION BY feature), 0.0001) AS a,
             greatest(count(*) FILTER (in_test) / sum(count(*) FILTER (in_test)) OVER (PARTITION BY feature), 0.0001) AS b
      FROM b GROUP BY feature, bin),
m AS (SELECT feature, avg(v) FILTER (NOT in_test) AS train_mean, avg(v) FILTER (in_test) AS test_mean FROM u GROUP BY feature)
SELECT feature, CAST(position AS INTEGER) AS position,
       CAST((SELECT count(*) FROM e WHERE e.feature = names.feature) + 1 AS INTEGER) AS bins, train_mean, test_mean,
       (SELECT sum((b - a) * ln(b / a)) FROM g WHERE g.feature = names.feature) AS drift
FROM names JOIN m USING (feature)
"""

AS_KNOWN_BACKTEST_SQL = f"""
WITH p AS ({NAIVE_LONG_SQL}),
k AS (SELECT store_id, item_id, date, sum(units_sold) AS units FROM sales_records
      WHERE epoch_us(loaded_at) < epoch_us(CAST(date AS TIMESTAMP)) + 8 * 86400000000 GROUP BY ALL)
SELECT horizon, count(*) AS rows, count_if(coalesce(k.units, 0) <> prediction)::BIGINT AS changed,
       sum(abs(actual - coalesce(k.units, 0))) / nullif(sum(actual), 0) AS known_wape,
       sum(abs(actual - prediction)) / nullif(sum(actual), 0) AS hindsight_wape
FROM p LEFT JOIN k ON k.store_id = p.store_id AND k.item_id = p.item_id AND k.date = p.date - 7
GROUP BY horizon
"""

FORECAST_ERROR_COST_SQL = f"""
WITH t AS ({TEST_ROWS_SQL}),
p AS (SELECT n.*, t.avg_price, CAST(n.date + n.horizon AS DATE) AS day
      FROM ({NAIVE_LONG_SQL}) n JOIN t ON t.store_id = n.store_id AND t.item_id = n.item_id AND t.date = n.date),
days AS (SELECT DISTINCT item_id, day FROM p),
c AS (SELECT d.item_id, d.day, arg_max(unit_cost, (valid_from, recorded_at, cost_id)) AS cost
      FROM days d JOIN item_costs i ON i.item_id = d.item_id AND i.valid_from <= d.day AND i.unit_cost > 0
      WHERE NOT isnan(i.unit_cost) GROUP BY ALL)
SELECT p.item_id, count(*) AS pairs, count_if(cost IS NULL)::BIGINT AS uncosted,
       coalesce(sum(greatest(prediction - actual, 0) * cost), 0) AS excess_cost,
       coalesce(sum(greatest(actual - prediction, 0) * (avg_price - cost)), 0) AS lost_margin,
       coalesce(sum(greatest(prediction - actual, 0) * cost) + sum(greatest(actual - prediction, 0) * (avg_price - cost)), 0)
         / nullif(sum(actual * avg_price) FILTER (cost IS NOT NULL), 0) AS error_share
FROM p LEFT JOIN c ON c.item_id = p.item_id AND c.day = p.day GROUP BY p.item_id
"""
