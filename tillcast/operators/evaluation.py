"""Forecast scoring: long-form predictions, WAPE, MAE, bias, selection and the baseline gate.

Forecasts that are columns of the feature rows are scored from error totals per date. Forecasts of
fitted models are a long table (model, store_id, item_id, date, horizon, actual, prediction). Every score is
a grouped aggregate, so only partial totals are shuffled.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, ForecastConfig
from tillcast.functions.calendar import day_number
from tillcast.functions.stats import ratio

PREDICTION_COLUMNS = ("model", "store_id", "item_id", "date", "horizon", "actual", "prediction")


def long_targets(features: DataFrame, horizon: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per feature row and horizon: (keys, date, horizon, actual, *keep)."""
    pairs = F.array(*[
        F.struct(F.lit(h).alias("horizon"), F.col(f"y_t_plus_{h}").alias("actual"))
        for h in range(1, horizon + 1)])
    return features.select("store_id", "item_id", "date", *keep, F.inline(pairs))


def naive_forecast(features: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG,
                   model: str = "naive_lag7") -> DataFrame:
    """Units at t - naive_lag predict every horizon."""
    lag = F.col(f"units_sold_lag_{cfg.naive_lag}")
    return (long_targets(features, cfg.horizon, keep=(f"units_sold_lag_{cfg.naive_lag}",))
            .select(F.lit(model).alias("model"), "store_id", "item_id", "date", "horizon",
                    "actual", lag.cast("double").alias("prediction")))


def seasonal_lag_columns(cfg: ForecastConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Units of date + h - naive_lag for h = 1..horizon, the same weekday's: lags of ``naive_lag - h`` days.

    The feature rows need those lags (``seasonal_lags``).
    """
    return {f"_seasonal_{h}": F.col(f"units_sold_lag_{cfg.naive_lag - h}" if h != cfg.naive_lag else "units_sold")
            for h in range(1, cfg.horizon + 1)}


def seasonal_lags(cfg: ForecastConfig = DEFAULT_CONFIG) -> ForecastConfig:
    """``cfg`` with every lag that ``seasonal_lag_columns`` reads."""
    return replace(cfg, lags=tuple(sorted({*cfg.lags, *(cfg.naive_lag - h for h in range(1, cfg.horizon + 1) if h != cfg.naive_lag)})))


def naive_lag(cfg: ForecastConfig = DEFAULT_CONFIG) -> list[Column]:
    """The naive forecast of every horizon: units ``cfg.naive_lag`` days ago."""
    return [F.col(f"units_sold_lag_{cfg.naive_lag}")] * cfg.horizon


def daily_errors(features: DataFrame, models: dict[str, list[Column]], by: tuple[str, ...] = ()) -> DataFrame:
    """Error totals per date, model and horizon (and ``by``), in one pass over the feature rows.

    ``models`` maps each model to its forecasts of horizons 1, 2, ... The result has a few rows per date, so a
    cutoff and every score after it can be taken from it without storing or repeating feature rows.
    """
    cells = []
    for model, forecasts in models.items():
        for h, forecast in enumerate(forecasts, start=1):
            miss = forecast.cast("double") - F.col(f"y_t_plus_{h}")
            cells.append(F.struct(
                F.lit(model).alias("model"), F.lit(h).alias("horizon"), F.sum(F.abs(miss)).alias("abs_error"),
                F.sum(f"y_t_plus_{h}").alias("actual_total"), F.sum(miss).alias("signed_error"),
                F.count_if(miss > 0).alias("over"), F.count_if(miss < 0).alias("under")))
    return features.groupBy("date", *by).agg(F.count("*").alias("rows"), F.array(*cells).alias("cells")).select(
        "date", *by, "rows", F.inline("cells"))


def error_cutoffs(errors: DataFrame, fractions: tuple[float, ...]) -> Column:
    """Exact day-number quantiles over the feature rows behind ``errors``, as one array."""
    model = errors.agg(F.min("model")).scalar()
    once = errors.where((F.col("horizon") == 1) & (F.col("model") == model))
    return once.agg(F.percentile(day_number("date"), F.array(*[F.lit(f) for f in fractions]), F.col("rows"))).scalar()


def errors_after(errors: DataFrame, fraction: float = DEFAULT_CONFIG.split_fraction) -> DataFrame:
    """The errors of the test split: dates after the quantile."""
    return errors.where(day_number("date") > error_cutoffs(errors, (fraction,))[0])


def total_errors() -> list[Column]:
    return [F.sum("rows").alias("rows"), F.sum("abs_error").alias("abs_error"),
            F.sum("actual_total").alias("actual_total")]


def scored() -> list[Column]:
    """Totals of whole units, and their WAPE."""
    return [F.col("rows"), F.col("abs_error").cast("bigint").alias("abs_error"), F.col("actual_total"),
            ratio(F.col("abs_error"), F.col("actual_total")).alias("wape")]


def mae(preds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return preds.groupBy(*by).agg(F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"))


def wape(preds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return preds.groupBy(*by).agg(
        ratio(F.sum(F.abs(F.col("actual") - F.col("prediction"))), F.sum("actual")).alias("wape"))


def horizon_scores(errors: DataFrame) -> DataFrame:
    """Per model and horizon: wape, mae, and the model's pooled and mean-over-horizon WAPE."""
    per = errors.groupBy("model", "horizon").agg(*total_errors()).withColumns({
        "wape": ratio(F.col("abs_error"), F.col("actual_total")),
        "mae": ratio(F.col("abs_error"), F.col("rows")),
    })
    by_model = Window.partitionBy("model")
    return per.withColumns({
        "pooled_wape": ratio(F.sum("abs_error").over(by_model), F.sum("actual_total").over(by_model)),
        "mean_wape": F.avg("wape").over(by_model),
    })


def baseline_by_horizon(errors: DataFrame) -> DataFrame:
    """Per horizon plus a pooled horizon 0: rows, abs_error, actual_total, wape, mae."""
    return errors.rollup("horizon").agg(*total_errors()).select(
        F.coalesce(F.col("horizon"), F.lit(0)).cast("int").alias("horizon"), *scored(),
        ratio(F.col("abs_error"), F.col("rows")).alias("mae"),
    )


def select_best(scores: DataFrame, baseline: str = "naive_lag7",
                candidates: DataFrame | None = None) -> DataFrame:
    """Lowest mean WAPE wins (first declared on ties); the gate compares WAPE with WAPE.

    ``scores`` has one or more rows per model with model, position, mean_wape.
    One output row: winner, winner_mean_wape, baseline_mean_wape, passed.
    A null mean WAPE never wins; with no finite candidate the winner is null.
    """
    per_model = scores.groupBy("model", "position").agg(F.max("mean_wape").alias("mean_wape"))
    pool = per_model if candidates is None else candidates
    ranked = pool.where(F.col("mean_wape").isNotNull()).agg(
        F.min_by(F.struct("model", "mean_wape"), F.struct("mean_wape", "position")).alias("best"))
    base = per_model.where(F.col("model") == baseline).agg(F.max("mean_wape")).scalar()
    return ranked.select(
        F.col("best.model").alias("winner"),
        F.col("best.mean_wape").alias("winner_mean_wape"),
        base.alias("baseline_mean_wape"),
        F.coalesce(F.col("best.mean_wape") <= base, F.lit(False)).alias("passed"),
    )
