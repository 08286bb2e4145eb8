"""Connected components of a table of links, by joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (long columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached. Each round gives every node the smallest label
    among its neighbours, then lets labels follow their own labels, so long chains shrink
    fast. Each round's labels are stored in the shared folder. A group of any size is only ever joined and
    grouped, never gathered. Null ends and links of a node to itself are ignored.
    """
    both = links.where("a != b").select("a", "b")
    both = materialize(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = (labels.join(near, F.col("node") == F.col("a"), "left")
                .select("node", F.col("component").alias("old"), F.least("component", "near").alias("to")))
        up = labels.select(F.col("node").alias("to"), F.col("component").alias("top"))
        moved = materialize(step.join(up, "to", "left").select("node", "old", F.least("to", "top").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels


def local_components(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For ``n`` rows in a task and links between rows ``i`` and ``j``: the first row that each one leads to."""
    labels = np.arange(n)
    while True:
        before = labels.copy()
        low = np.minimum(labels[i], labels[j])
        np.minimum.at(labels, i, low)
        np.minimum.at(labels, j, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels
