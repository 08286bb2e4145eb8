"""Validation of delivered text sales files into the typed sales schema.

Every field is trimmed; empty text and the tokens NA, None, null and NaN mean
null. Dates must be yyyy-mm-dd real days; whole-number columns accept a zero
fraction (12.0); flags must be 0 or 1; decimals are plain decimal numbers. A
line with a null key or any field that fails its type is quarantined with
the first reason found. Only the latest delivery of each file counts.

All checks are column expressions, so validation runs inside whole-stage
code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sources.tables import SALES_LINE_SCHEMA

# Text that means "missing" in delivered files (exact case, after trimming).
NULL_TOKENS = ("", "NA", "None", "null", "NaN")

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
WHOLE_PATTERN = r"^[+-]?\d+(\.0+)?$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

KEY_FIELDS = ("date", "store_id", "item_id")
FLAG_FIELDS = ("is_weekend", "is_holiday")
LINE_META = ("file_name", "line_number", "received_at")


def cleaned(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def parsed(field: str, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) of one cleaned text field; ok is true for nulls."""
    t = F.col(field)
    if kind == "date":
        value = F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    elif kind in ("bigint", "int"):
        whole = F.when(t.rlike(WHOLE_PATTERN), F.regexp_replace(t, r"\.0+$", ""))
        value = whole.try_cast(kind)
        if field in FLAG_FIELDS:
            value = F.when(value.isin(0, 1), value)
    elif kind == "double":
        value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    else:
        value = t
    return value, t.isNull() | value.isNotNull()


def validate_lines(lines: DataFrame) -> DataFrame:
    """Typed fields plus a ``reason`` column (null for a good line)."""
    clean = lines.select(*LINE_META, *[cleaned(f.name).alias(f.name) for f in SALES_LINE_SCHEMA])
    typed, checks = {}, []
    for f in SALES_LINE_SCHEMA:
        value, ok = parsed(f.name, f.dataType.simpleString())
        typed[f.name] = value
        checks.append((f.name, ok))
    null_key = F.lit(False)
    for k in KEY_FIELDS:
        null_key = null_key | F.col(k).isNull()
    reason = F.when(null_key, F.lit("null_key"))
    for name, ok in checks:
        reason = reason.when(~ok, F.lit(f"bad_{name}"))
    return clean.select(*LINE_META, *[typed[f.name].alias(f.name) for f in SALES_LINE_SCHEMA],
                        reason.alias("reason"))


def latest_deliveries(landing: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file, exact repeats removed.

    The newest arrival per file is a grouped maximum (one row per file) joined
    back to the lines, so a file holding a large share of all lines is never
    gathered into one task; adaptive execution splits a skewed join side.
    """
    lines = landing.dropDuplicates()
    newest = lines.groupBy("file_name").agg(F.max("received_at").alias("_latest"))
    return (lines.join(newest, "file_name").where(F.col("received_at") == F.col("_latest"))
            .drop("_latest").select(*landing.columns))


def split_good_bad(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed lines, quarantined lines with file, line, arrival and reason)."""
    checked = validate_lines(latest_deliveries(landing))
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).select(*LINE_META, "reason")
    return good, bad
