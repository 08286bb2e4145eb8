"""Lag, rolling, price, promotion, calendar and target features of the dense panel.

Offsets count rows, which equal days because the panel has one row per series
and day. Every window expression shares one (store_id, item_id) partitioning
and date ordering, so all of them run in one Window node after a single
sort, inside the partitioning the panel already has. Rolling sums use three
sliding frames (7, 14, 28 prior rows), and so do the deviations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions import calendar as cal
from tillcast.operators.panel import PANEL_COLUMNS, series_window


def prior_frame(n: int) -> Window:
    """The n rows before the current one in its series."""
    return series_window().rowsBetween(-n, -1)


def rolling_std(n: int, rn: Column) -> Column:
    """Sample standard deviation of the n prior units."""
    return F.when(rn > n, F.stddev_samp("units_sold").over(prior_frame(n)))


def feature_columns(cfg: ForecastConfig = DEFAULT_CONFIG, with_targets: bool = True) -> dict[str, Column]:
    """Name -> expression of every derived column, in feature-table order.

    A rolling statistic is null unless all n prior rows exist in the series
    (row number > n). Sums over the same frame share one sliding frame.
    """
    w = series_window()
    u = F.col("units_sold")
    rn = F.row_number().over(w)
    out: dict[str, Column] = {
        "day_of_week": cal.day_of_week("date"),
        "week_of_year": cal.iso_week("date"),
        "is_month_start": cal.is_month_start("date"),
        "is_month_end": cal.is_month_end("date"),
    }
    for k in cfg.lags:
        out[f"units_sold_lag_{k}"] = F.lag(u, k).over(w)
    for n in cfg.windows:
        out[f"rolling_mean_{n}"] = F.when(rn > n, F.sum(u).over(prior_frame(n)) / F.lit(float(n)))
    for n in cfg.windows:
        out[f"rolling_std_{n}"] = rolling_std(n, rn)
    m = cfg.max_window
    out[f"rolling_max_{m}"] = F.when(rn > m, F.max(u).over(prior_frame(m)))
    out["zero_sales_flag"] = (u == 0).cast("int")
    lagged_price = F.lag("avg_price", cfg.price_lag).over(w)
    out[f"price_lag_{cfg.price_lag}"] = lagged_price
    out[f"price_change_pct_{cfg.price_lag}"] = F.try_divide(F.col("avg_price") - lagged_price,
                                                            lagged_price)
    promo = (F.col("promotion_discount_pct") > 0).cast("int")
    out["promo_flag"] = promo
    out[f"promo_days_last_{cfg.promo_window}"] = F.when(
        rn > cfg.promo_window, F.sum(promo).over(prior_frame(cfg.promo_window))).cast("bigint")
    dow_sin, dow_cos = cal.cyclic(cal.day_of_week("date"), 7)
    month_sin, month_cos = cal.cyclic("month", 12)
    out["dow_sin"], out["dow_cos"] = dow_sin, dow_cos
    out["month_sin"], out["month_cos"] = month_sin, month_cos
    if with_targets:
        for h in range(1, cfg.horizon + 1):
            out[f"y_t_plus_{h}"] = F.lead(u, h).over(w)
    return out


def add_features(panel: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG,
                 with_targets: bool = True) -> DataFrame:
    """Append every feature (and target) column to the dense panel in one Window pass."""
    cols = feature_columns(cfg, with_targets)
    return panel.select(*[F.col(c) for c in PANEL_COLUMNS],
                        *[e.alias(name) for name, e in cols.items()])


def drop_incomplete(df: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop the rows of a feature table with a null in any of its columns.

    Panel units and discounts are never null. So where the units of n or more days ago are known, statistics of
    the last n days are too and need no look: readers of few columns then don't pay for the rolling windows.
    """
    back = max(cfg.lags)
    known = {f"{name}_{n}" for name in ("rolling_mean", "rolling_std") for n in cfg.windows if 1 < n <= back}
    known |= {f"{name}_{n}" for name, n in (("rolling_max", cfg.max_window), ("promo_days_last", cfg.promo_window)) if n <= back}
    return df.dropna(how="any", subset=[c for c in feature_table_columns(cfg) if c in df.columns and c not in known])


def feature_table_columns(cfg: ForecastConfig = DEFAULT_CONFIG) -> list[str]:
    return list(PANEL_COLUMNS) + list(feature_columns(cfg).keys())
