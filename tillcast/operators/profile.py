"""Table profiling: shape, column types and counts, nulls, duplicates, summaries, histograms.

Per-column checks are one wide aggregate unpivoted into rows (a single scan),
or an unpivot into (column_name, value) pairs followed by a grouped count, so
work is spread over the cluster by (column, value) and partially aggregated
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.config import LABEL_COLUMNS, NUMERIC_COLUMNS
from tillcast.operators.ranking import with_running_totals


def unpivot_one_row(row: DataFrame, columns: list[str], value_name: str) -> DataFrame:
    """Turn a one-row aggregate with one column per profiled column into rows."""
    return row.unpivot([], columns, "column_name", value_name)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-null count and categorical/numerical role per column."""
    counts = unpivot_one_row(df.agg(*[F.count(c).alias(c) for c in df.columns]),
                             df.columns, "non_null")
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(),
          "categorical" if isinstance(f.dataType, T.StringType) else "numerical")
         for f in df.schema.fields],
        "column_name string, data_type string, role string")
    return meta.join(counts, "column_name").select("column_name", "data_type", "non_null", "role")


def date_coverage(df: DataFrame, col: str = "date") -> DataFrame:
    return df.agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"),
                  F.count_distinct(col).alias("distinct_dates"))


def null_counts(df: DataFrame) -> DataFrame:
    """True nulls per column; text such as 'None' is a value."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return unpivot_one_row(row, df.columns, "null_count")


def gather_equal_rows(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one partition, for grouping by whole rows.

    Most rows are distinct, so grouping them before the shuffle would hold nearly all rows of an input file in memory.
    Decimals are left out: grouping takes 0.0 and -0.0 as equal and would shuffle again.
    """
    return df.repartition(*[f.name for f in df.schema.fields if not isinstance(f.dataType, (T.DoubleType, T.FloatType))])


def duplicate_count(df: DataFrame) -> DataFrame:
    """rows, distinct_rows (nulls compare equal) and duplicates = rows - distinct_rows."""
    groups = gather_equal_rows(df).groupBy(*df.columns).count()
    return groups.agg(F.sum("count").cast("bigint").alias("rows"),
                      F.count("*").alias("distinct_rows")).select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def describe(df: DataFrame, cols: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """One row per numeric column: count, mean, sample deviation, minimum, exact quartiles, maximum.

    Quartiles are read from running counts of the sorted distinct values, which are spread over
    the cluster by range, so no task holds all values of a column.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("p")).select("p.*")
    summary = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    counts = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count("*").alias("n"))
    ranked = with_running_totals(counts, [F.col("v")], {"up_to": "n"}, ("column_name",))

    def at(position: Column) -> Column:
        return F.min(F.when(F.col("up_to") > position, F.col("v")))

    places = {name: F.lit(p) * (F.col("count") - 1) for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))}
    around = ranked.join(F.broadcast(summary.select("column_name", "count")), "column_name").groupBy(
        "column_name", "count").agg(*[
            F.struct(at(F.floor(x)).alias("low"), at(F.ceil(x)).alias("high")).alias(name)
            for name, x in places.items()])
    quartiles = around.select("column_name", *[
        F.when(F.col(f"{name}.low") == F.col(f"{name}.high"), F.col(f"{name}.low")).otherwise(
            F.col(f"{name}.low") + (F.col(f"{name}.high") - F.col(f"{name}.low")) * (x - F.floor(x))).alias(name)
        for name, x in places.items()])
    return summary.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def distinct_values(df: DataFrame, cols: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Value set of each label and flag column as text, null included, with row counts."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*")
    return long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column.

    Values are unpivoted, de-duplicated per (column, value) with map-side partial aggregation, then
    counted per column. Numbers, dates and times stand as one whole number each, which takes far less memory than text.
    """
    def as_number(f: T.StructField) -> Column | None:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            # The hash of a single number is one-to-one, and equal for 0.0 and -0.0.
            return F.when(c.isNotNull(), F.xxhash64(c.cast("double")))
        if isinstance(f.dataType, T.TimestampType):
            return F.unix_micros(c)
        if isinstance(f.dataType, T.DateType):
            return F.unix_date(c).cast("bigint")
        return c.cast("bigint") if isinstance(f.dataType, T.IntegralType) else None

    cells = []
    for position, f in enumerate(df.schema.fields):
        number = as_number(f)
        text = F.col(f.name).cast("string") if number is None else F.lit(None).cast("string")
        cells.append(F.struct(F.lit(position).alias("position"), (F.lit(None).cast("bigint") if number is None else number).alias("number"),
                              text.alias("text")))
    values = df.select(F.inline(F.array(*cells))).where(F.col("number").isNotNull() | F.col("text").isNotNull())
    per = values.distinct().groupBy("position").agg(F.count("*").alias("distinct_values"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "position int, column_name string")
    return names.join(per, "position", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))


def history_depth(df: DataFrame, key: str = "item_id") -> DataFrame:
    """Distinct selling days per key, summarised with exact quartiles."""
    days = (df.where(F.col(key).isNotNull() & F.col("date").isNotNull())
            .select(key, "date").distinct()
            .groupBy(key).agg(F.count("*").alias("days")))
    d = F.col("days")
    q = F.percentile(d, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return days.agg(
        F.count("*").alias("items"), F.avg(d).alias("mean"), F.stddev_samp(d).alias("std"),
        F.min(d).alias("min"), q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"),
        F.max(d).alias("max"))


def histogram(df: DataFrame, col: str = "units_sold", bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max, the last one closed; empty bins count 0.

    The range is a scalar subquery; every row is binned where it lives, and
    only per-bin partial counts are shuffled.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("x"))
    rng = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo0 = rng.select("lo").scalar()
    hi0 = rng.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    b = F.least(F.floor((F.col("x") - lo) * F.lit(float(bins)) / (hi - lo)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
