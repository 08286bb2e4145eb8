"""The complete rows of the feature table, made from arrays of whole series.

Spark fills gaps, shuffles and sorts the rollup by series. Each task then lays the units and prices of its series out by day, so
that lags, targets and rolling statistics are shifted slices instead of a window per row and column. Values are the same to
the last bit as those of ``features.add_features`` over the dense panel, which also keeps incomplete rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import DEFAULT_CONFIG, SERIES_KEYS, ForecastConfig
from tillcast.operators import features as feat
from tillcast.operators import panel as pnl

#: Days of series handled at a time, so that memory follows neither the number of series nor their sales.
DAYS_AT_ONCE = 1 << 16
CARRIED = (*SERIES_KEYS, *pnl.FILLED_FORWARD)


def day_maker(out: dict[str, str], cfg: ForecastConfig) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rollup rows of sorted series -> the columns ``out`` of their days with complete features.

    What runs in tasks is defined here and uses plain values, so executors need numpy and pyarrow but not this package.
    """
    lags, windows, max_window, price_lag, promo_window, horizon = cfg.lags, cfg.windows, cfg.max_window, cfg.price_lag, cfg.promo_window, cfg.horizon
    back, ahead = max(*lags, *windows, max_window, price_lag, promo_window), horizon
    carried, no_promotion, at_once = CARRIED, pnl.NO_SALE["promotion_type"], DAYS_AT_ONCE

    def whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """The same rows, cut only where a series starts."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            starts = np.flatnonzero(batch.column("starts").to_numpy(zero_copy_only=False))
            if len(starts) and (held or starts[-1]):
                yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])]).combine_chunks()
                held = []
                batch = batch.slice(starts[-1])
            held.append(batch)
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def deviation(values, n: int) -> np.ndarray:
        """Sample standard deviation of the n prior days, updated day by day like Spark's ``stddev_samp``."""
        mean, squares = 0.0, 0.0
        for i in range(1, n + 1):
            delta = values(i - n - 1) - mean
            step = delta / i
            mean, squares = mean + step, squares + delta * (delta - step)
        return np.sqrt(squares / (n - 1.0))

    def statistics(units, price, promoted) -> dict[str, Callable[[], np.ndarray]]:
        """How to make each column that looks at other days. The arguments give the values of so many days later."""
        exact = lambda k: units(k).astype(float)
        prior = lambda of, n: (of(-k) for k in range(1, n + 1))
        return {
            **{f"units_sold_lag_{k}": lambda k=k: units(-k) for k in lags},
            **{f"rolling_mean_{n}": lambda n=n: sum(prior(units, n)) / float(n) for n in windows},
            **{f"rolling_std_{n}": lambda n=n: deviation(exact, n) for n in windows},
            f"rolling_max_{max_window}": lambda: reduce(np.maximum, prior(units, max_window)),
            f"price_lag_{price_lag}": lambda: price(-price_lag),
            f"promo_days_last_{promo_window}": lambda: sum(prior(promoted, promo_window)),
            **{f"y_t_plus_{h}": lambda h=h: units(h) for h in range(1, horizon + 1)},
        }

    def days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_series(batches):
            starts = np.flatnonzero(table["starts"].to_numpy())
            ends = np.append(starts[1:], table.num_rows)
            first, span = table["first"][0].as_py(), table["span"][0].as_py()
            width, many = span - back - ahead, max(1, at_once // span)
            for a in range(0, len(starts) if width > 0 else 0, many):
                low, high = starts[a], ends[a : a + many][-1]
                yield from chunk(table.slice(low, high - low), starts[a : a + many] - low, first, span, width)

    def chunk(rows: pa.Table, starts: np.ndarray, first: int, span: int, width: int) -> Iterator[pa.RecordBatch]:
        series = np.searchsorted(starts, np.arange(rows.num_rows), "right") - 1
        cell = series * span + rows["day"].to_numpy()
        source = np.zeros(len(starts) * span, np.int64)  # the row whose price and labels hold on each day
        source[np.arange(len(starts)) * span] = starts
        source[cell] = np.arange(rows.num_rows)
        source = np.maximum.accumulate(source)

        def by_day(values: np.ndarray):
            return lambda k: values.reshape(-1, span)[:, back + k : back + k + width]

        def sold(column: str) -> np.ndarray:
            values = rows[column].to_numpy()
            laid = np.zeros(len(source), values.dtype)
            laid[cell] = values
            return laid

        at = by_day(source)(0).ravel()
        keep = np.flatnonzero(rows["whole"].to_numpy()[at])
        at = pa.array(at[keep])
        price = by_day(rows["avg_price"].to_numpy()[source])
        make = statistics(by_day(sold("units_sold")), price, by_day((sold("promotion_discount_pct") > 0).astype(np.int64)))
        dates = np.tile(np.arange(first + back, first + back + width, dtype=np.int32), len(starts))[keep]
        columns = {"date": pa.array(dates).view(pa.date32())}
        for c in out:
            if c in make:
                columns[c] = pa.array(make[c]().ravel()[keep])
            elif c in carried:
                columns[c] = rows[c].combine_chunks().take(at)
            elif c == "promotion_type":
                observed = np.zeros(len(source), bool)
                observed[cell] = True
                columns[c] = pc.if_else(pa.array(by_day(observed)(0).ravel()[keep]), rows[c].combine_chunks().take(at), no_promotion)
            elif c != "date":
                columns[c] = pa.array(by_day(sold(c))(0).ravel()[keep])
        yield pa.RecordBatch.from_pydict(columns)

    return days


def complete_features(rollup: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The feature table of a stored rollup without its incomplete rows.

    With ``columns``, only these and what tells complete rows apart are made.
    """
    derived = feat.feature_columns(cfg)
    named = [c for c in (*pnl.PANEL_COLUMNS, *derived) if columns is None or c in columns]
    change = f"price_change_pct_{cfg.price_lag}"
    lagged = f"price_lag_{cfg.price_lag}"
    looking = ("units_sold_lag_", "rolling_", "price_lag_", "promo_days_last_", "y_t_plus_")
    made = {*[c for c in derived if c.startswith(looking)], *CARRIED, *pnl.NO_SALE}
    needed = {*named, "avg_price", lagged, *({"units_sold"} if "zero_sales_flag" in named else ()),
              *({"promotion_discount_pct"} if "promo_flag" in named else ())}
    types = {f.name: f.dataType.simpleString() for f in rollup.schema.fields}
    of = lambda c: types.get(c, "double" if c.startswith(("rolling_mean", "rolling_std", "price_lag")) else "bigint")
    out = {"date": "date", **{c: of(c) for c in sorted(made & needed)}}
    tasks = int(rollup.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # as in expand_series
    start, end = pnl.date_bounds(rollup)
    filled = pnl.fill_forward_backward(pnl.fill_constants(rollup.repartition(tasks, *SERIES_KEYS)))
    known = [F.col(c).isNotNull() for c in pnl.FILLED_FORWARD] + [~F.isnan(c) for c in pnl.FILLED_FORWARD if types[c] == "double"]
    rows = filled.select(
        *CARRIED, *pnl.NO_SALE, F.coalesce(reduce(lambda a, b: a & b, known), F.lit(False)).alias("whole"),
        F.lag("date").over(pnl.series_window()).isNull().alias("starts"), F.date_diff("date", start).alias("day"),
        F.unix_date(start).alias("first"), (F.date_diff(end, start) + 1).alias("span"), "date")
    laid_out = rows.sortWithinPartitions(*SERIES_KEYS, "date").drop("date").mapInArrow(day_maker(out, cfg), ", ".join(f"{c} {t}" for c, t in out.items()))
    table = pnl.attach_calendar(laid_out, pnl.daily_calendar(rollup))
    derived[change] = F.try_divide(F.col("avg_price") - F.col(lagged), F.col(lagged))
    checked = table.withColumn(change, derived[change]).dropna(subset=[*pnl.CALENDAR_COLUMNS, "avg_price", lagged, change])
    return checked.select(*[F.col(c) if c in checked.columns else derived[c].alias(c) for c in named])
