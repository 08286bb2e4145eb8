"""Builders of small sales tables for hand-computed cases (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from tillcast.sources.tables import SALES_SCHEMA

DEFAULTS = {
    "category": "Toys", "sub_category": "Plush", "units_sold": 1, "revenue": 1.0,
    "avg_price": 1.0, "footfall": 100.0, "promotion_type": "no_promotion",
    "promotion_discount_pct": 0.0, "is_weekend": 0, "is_holiday": 0, "holiday_type": "no_holiday",
    "weather_condition": "Sunny", "temperature_c": 10.0,
}


def sales_rows(spark, rows: list[dict]):
    """A sales DataFrame; unspecified columns take DEFAULTS, record ids count up."""
    out = []
    for i, r in enumerate(rows, start=1):
        full = {**DEFAULTS, "record_id": i, "loaded_at": dt.datetime(2026, 1, 1, 12, 0, 0), **r}
        out.append(tuple(full.get(f.name) for f in SALES_SCHEMA.fields))
    return spark.createDataFrame(out, SALES_SCHEMA)


def ramp(spark, days: int = 45, scale: int = 1, store: str = "A", item: str = "x", start=dt.date(2025, 1, 1)):
    """One series: units (i + 1) * scale, price 10 then 12 from day 30, discount 10 every 7th day."""
    return sales_rows(spark, [
        {"date": start + dt.timedelta(days=i), "store_id": store, "item_id": item,
         "units_sold": (i + 1) * scale, "avg_price": 10.0 if i < 30 else 12.0,
         "promotion_discount_pct": 10.0 if i % 7 == 0 else 0.0}
        for i in range(days)])
