"""How far distributions moved between two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.stats import ratio
from tillcast.operators.ranking import with_running_totals

SMALLEST_SHARE = 0.0001


def feature_drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """Population stability of each feature between the rows with ``in_test`` false and true.

    Bins are cut at the tenths of the training values. Equal values (rounded to 6 decimals) are counted together
    first, so edges, shares and means come from counts per value. drift is null if either period has no rows.
    """
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value"))
                       for c in features])
    counts = rows.select("in_test", F.inline(values)).groupBy("feature", "value").agg(
        F.count_if(~F.col("in_test")).alias("train"), F.count_if("in_test").alias("test"))
    ranked = with_running_totals(counts, [F.col("value")], {"up_to": "train"}, ("feature",))

    train, test = F.col("train_rows"), F.col("test_rows")
    totals = ranked.groupBy("feature").agg(
        F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"),
        ratio(F.sum(F.col("value") * F.col("train")), F.sum("train")).alias("train_mean"),
        ratio(F.sum(F.col("value") * F.col("test")), F.sum("test")).alias("test_mean"))
    reached = [F.min(F.when((F.col("train") > 0) & (F.col("up_to") * 10 >= train * k), F.col("value")))
               for k in range(1, 10)]
    edges = ranked.join(F.broadcast(totals.select("feature", "train_rows")), "feature").groupBy("feature").agg(
        F.array_distinct(F.array_compact(F.array(*reached))).alias("edges"))
    summary = totals.join(edges, "feature")

    below = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    bins = ranked.join(F.broadcast(summary), "feature").groupBy("feature", "train_rows", "test_rows", below.alias("bin")).agg(
        F.sum("train").alias("train"), F.sum("test").alias("test"))
    a = F.greatest(ratio(F.col("train"), train), F.lit(SMALLEST_SHARE))
    b = F.greatest(ratio(F.col("test"), test), F.lit(SMALLEST_SHARE))
    moved = F.when((train > 0) & (test > 0), (b - a) * F.log(b / a))
    drifts = bins.groupBy("feature").agg(F.sum(moved).alias("drift"))

    names = rows.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(features, start=1)], "feature string, position int")
    return names.join(summary, "feature", "left").join(drifts, "feature", "left").select(
        "feature", "position", (F.coalesce(F.size("edges"), F.lit(0)) + 1).alias("bins"),
        "train_mean", "test_mean", "drift")
