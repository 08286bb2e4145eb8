"""Declared schemas and readers of the sales, product and store tables.

Tables are Parquet files named ``<table>.parquet`` under one folder. Reading
with the declared schema keeps types stable however the files were written,
and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("footfall", T.DoubleType()),
    T.StructField("promotion_type", T.StringType()),
    T.StructField("promotion_discount_pct", T.DoubleType()),
    T.StructField("is_weekend", T.IntegerType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("holiday_type", T.StringType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The 16 business columns of one sales line, typed.
SALES_LINE_SCHEMA = T.StructType(SALES_SCHEMA.fields[1:-1])

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(f.name, T.StringType()) for f in SALES_LINE_SCHEMA.fields]
)

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("base_price", T.DoubleType()),
    T.StructField("launched_on", T.DateType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.StructType([
        T.StructField("color", T.StringType()),
        T.StructField("weight_g", T.DoubleType()),
        T.StructField("origin", T.StringType()),
    ])),
    T.StructField("description", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("floor_area_m2", T.DoubleType()),
])

ITEM_COSTS_SCHEMA = T.StructType([
    T.StructField("cost_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

SCHEMAS = {
    "sales_records": SALES_SCHEMA,
    "sales_landing": LANDING_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "stores": STORES_SCHEMA,
    "item_costs": ITEM_COSTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_records")


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_landing")


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stores")


def read_item_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_costs")
