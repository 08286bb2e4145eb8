"""Bounded, repeatable samples of rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 30


def bounded_sample(rows: DataFrame, key: str, most: int, by: str | None = None) -> DataFrame:
    """About ``most`` rows, or so many for each value of ``by``, picked by a hash of ``key``.

    The same rows come back on each run. ``by`` must have few values: their counts are collected.
    """
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(SCALE))
    if by is None:
        return rows.where(place < int(SCALE * min(1.0, most / max(1, rows.count()))))
    counts = rows.groupBy(by).count().collect()
    wanted = F.lit(False)
    for value, n in counts:
        wanted |= F.col(by).eqNullSafe(F.lit(value)) & (place < int(SCALE * min(1.0, most / n)))
    return rows.where(wanted)
