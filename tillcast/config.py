"""Column names and forecasting parameters shared by every job.

The defaults describe the daily store-item demand model: five unit lags, three
rolling windows, a seven-day horizon and a time split at the 0.8 date quantile.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SERIES_KEYS = ("store_id", "item_id")
DATE_COL = "date"

# Columns of the typed sales table, in stored order.
SALES_COLUMNS = (
    "record_id", "date", "store_id", "item_id", "category", "sub_category",
    "units_sold", "revenue", "avg_price", "footfall", "promotion_type",
    "promotion_discount_pct", "is_weekend", "is_holiday", "holiday_type",
    "weather_condition", "temperature_c", "loaded_at",
)

# The 16 business columns a sales line carries (no record id, no load time).
SALES_LINE_COLUMNS = SALES_COLUMNS[1:-1]

# Calendar attributes shared by every series on one date.
CALENDAR_COLUMNS = (
    "is_weekend", "is_holiday", "holiday_type", "weather_condition",
    "temperature_c", "month",
)

# Label and flag columns whose value sets are profiled.
LABEL_COLUMNS = (
    "store_id", "category", "sub_category", "item_id", "is_weekend",
    "is_holiday", "holiday_type", "promotion_type", "weather_condition",
)

# Numeric sales columns summarised by describe (ids and dates excluded).
NUMERIC_COLUMNS = (
    "units_sold", "revenue", "avg_price", "footfall", "promotion_discount_pct",
    "is_weekend", "is_holiday", "temperature_c",
)


@dataclass(frozen=True)
class ForecastConfig:
    """Feature and split parameters of the demand model."""

    lags: tuple[int, ...] = (1, 3, 7, 14, 28)
    windows: tuple[int, ...] = (7, 14, 28)
    max_window: int = 7
    price_lag: int = 7
    promo_window: int = 7
    horizon: int = 7
    split_fraction: float = 0.8
    naive_lag: int = 7
    keys: tuple[str, ...] = field(default=SERIES_KEYS)

    @property
    def targets(self) -> list[str]:
        return [f"y_t_plus_{h}" for h in range(1, self.horizon + 1)]

    @property
    def features(self) -> list[str]:
        """The model features, in the order the model matrix stores them."""
        return (
            [f"units_sold_lag_{k}" for k in self.lags]
            + [f"rolling_mean_{n}" for n in self.windows]
            + [f"rolling_std_{n}" for n in self.windows]
            + [f"rolling_max_{self.max_window}", "zero_sales_flag", "avg_price",
               f"price_change_pct_{self.price_lag}", "promotion_discount_pct",
               f"promo_days_last_{self.promo_window}", "dow_sin", "dow_cos",
               "month_sin", "month_cos", "is_weekend", "is_holiday"]
        )


DEFAULT_CONFIG = ForecastConfig()
