"""Near-duplicate embeddings, found in a forest of random-projection trees.

Equal vectors are grouped first. A tree splits space again and again at hyperplanes in random directions. Vectors
near a hyperplane go to both sides (spill), so that close pairs seldom part, and several trees
find what one has missed. Vectors are compared within leaves only and each pair's cosine is
verified in double precision.

The hyperplanes are learned from a bounded sample; every vector is then routed. A leaf that is
large nevertheless is compared in blocks: each pair of blocks is a task of its own, so no task
holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components, local_components
from tillcast.llm.samples import bounded_sample
from tillcast.sources.storage import materialize

THRESHOLD = 0.95
#: Share of the pairs at the threshold that at least one tree must keep together.
RECALL = 0.9999
#: Vectors go to both sides within this share of the distance that a pair at the threshold usually has along a direction.
SPILL = 0.25
SAMPLE = 20_000
LEAF = 1_000
BLOCK = 2_000


def split_shares(threshold: float, spill: float = SPILL) -> tuple[float, float]:
    """Of vectors at a split, the share that goes to both sides; of pairs at the threshold, the share that it parts.

    Along a random direction two unit vectors are close to normal, with their cosine as correlation.
    """
    rng = np.random.default_rng(7)
    one, other = rng.normal(size=(2, 400_000))
    other = threshold * one + math.sqrt(max(0.0, 1 - threshold**2)) * other
    margin = spill * math.sqrt(max(0.0, 2 - 2 * threshold))
    return float((abs(one) <= margin).mean()), float(((np.minimum(one, other) <= -margin) & (np.maximum(one, other) > margin)).mean())


def plan_trees(rows: int, threshold: float, leaf: int = LEAF, recall: float = RECALL) -> tuple[int, int]:
    """Depth and number of trees. Spill fills the leaves, and each level parts some of the pairs."""
    both, parted = split_shares(threshold)
    depth = max(0, math.ceil(math.log(max(1, rows / leaf)) / math.log(2 / (1 + both))))
    missed = 1 - (1 - parted) ** depth
    return depth, 1 if missed <= 1 - recall else math.ceil(math.log(1 - recall) / math.log(missed))


class Forest:
    """Trees of hyperplanes. Vectors within ``spill`` of one go to both sides.

    Two unit vectors of cosine c differ by sqrt(2 - 2c) at most, and by that over the square root of the dimension in a
    usual random direction. With a small part of that as spill a tree parts some close pairs, but few vectors are repeated, so
    more trees cost less than more spill.
    """

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, leaf: int = LEAF, seed: int = 11):
        rng = np.random.default_rng(seed)
        n, dim = sample.shape
        self.spill = SPILL * math.sqrt(max(0.0, 2 - 2 * threshold)) / math.sqrt(max(1, dim))
        depth, trees = plan_trees(rows, threshold, leaf)
        self.trees = []
        for _ in range(trees):
            nodes: dict[int, tuple[np.ndarray, float]] = {}
            waiting = [(1, np.arange(n), 0)]
            while waiting:
                node, members, level = waiting.pop()
                if level == depth or len(members) < 8:
                    continue
                direction = rng.normal(size=dim)
                direction /= np.linalg.norm(direction)
                at = sample[members] @ direction
                middle = float(np.median(at))
                left, right = at <= middle, at > middle
                if not right.any():
                    continue
                nodes[node] = (direction, middle)
                waiting += [(2 * node, members[left], level + 1), (2 * node + 1, members[right], level + 1)]
            self.trees.append(nodes)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves that they fall into, over all trees."""
        rows, found = [], []
        for t, nodes in enumerate(self.trees):
            waiting = [(1, np.arange(len(vectors)))]
            while waiting:
                node, members = waiting.pop()
                if not len(members):
                    continue
                if node not in nodes:
                    rows.append(members)
                    found.append(np.full(len(members), t << 40 | node))
                    continue
                direction, middle = nodes[node]
                at = vectors[members] @ direction - middle
                waiting += [(2 * node, members[at <= self.spill]), (2 * node + 1, members[at > -self.spill])]
        return np.concatenate(rows), np.concatenate(found)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, np.float64) for v in column])


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``key, vector, n``: smallest id, doubles and number of each distinct usable vector.

    Vectors that are null, all zero, or hold null or non-finite components are left out, and rows without an id.
    """
    usable = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    return (vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
            .groupBy("vector").agg(F.min("vec_id").alias("key"), F.count("*").alias("n")))


def near_pairs_by_leaf(distinct: DataFrame, threshold: float, leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """``key, n_links, near`` of each block of each leaf: links found there and a key that they lead to, the same
    one for all that hang together.

    A pair that meets in several leaves is counted in the first leaf that both share. ``distinct`` has ``key``, ``vector`` and ``n``.
    """
    sample = bounded_sample(distinct, "key", SAMPLE).select("vector").toArrow().column("vector").to_pylist()
    by_size: dict[int, list] = {}
    for v in sample:
        by_size.setdefault(len(v), []).append(v)
    rows = distinct.count()
    forests = {}
    for dim, group in by_size.items():
        x = np.array(sorted(group))
        forests[dim] = Forest(x / np.linalg.norm(x, axis=1, keepdims=True), rows, threshold, leaf)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.asarray(v) for v in batch.column("vector").to_pylist()]
            dims = np.array([len(v) for v in raw])
            for dim in np.unique(dims):
                at = np.flatnonzero(dims == dim)
                x = np.array([raw[i] for i in at])
                x /= np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                forest = forests.get(int(dim))
                member, leaf = forest.leaves(x) if forest else (np.arange(len(at)), np.zeros(len(at), np.int64))
                order = np.argsort(member, kind="stable")
                leaves = [np.sort(part) for part in np.split(leaf[order], np.cumsum(np.bincount(member, minlength=len(at)))[:-1])]
                yield pa.RecordBatch.from_pydict({
                    "key": batch.column("key").take(pa.array(at)), "n": batch.column("n").take(pa.array(at)), "dim": dims[at],
                    "unit": pa.array(list(x), pa.list_(pa.float64())), "leaves": pa.array(leaves, pa.list_(pa.int64()))})

    routed = materialize(distinct.mapInArrow(route, "key long, n long, dim long, unit array<double>, leaves array<long>"))
    placed = routed.select("*", F.explode("leaves").alias("leaf"))
    blocks = placed.groupBy("dim", "leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    tasks = (placed.join(blocks, ["dim", "leaf"]).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("dim", "leaf", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "n", "unit", "leaves"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = group["leaf"].iat[0], group["low"].iat[0], group["high"].iat[0]
        group = group.sort_values("key", kind="stable")
        left, right = group[group["block"] == low], group[group["block"] == high]
        a, b = _matrix(left["unit"]), _matrix(right["unit"])
        if not len(a) or not len(b):
            return pd.DataFrame({"key": [], "n_links": [], "near": []})
        i, j = np.nonzero(a @ b.T >= threshold)
        keys_a, keys_b = left["key"].to_numpy(), right["key"].to_numpy()
        if low == high:
            i, j = i[i < j], j[i < j]
        first = _first_shared(left["leaves"].to_numpy(), right["leaves"].to_numpy(), i, j) == leaf
        i, j = i[first], j[first]
        n_a, n_b = left["n"].to_numpy(), right["n"].to_numpy()
        if low == high:
            keys, links = keys_a, np.bincount(i, n_a[j], len(a)) + np.bincount(j, n_a[i], len(a))
        else:
            keys, links = np.concatenate([keys_a, keys_b]), np.concatenate([np.bincount(i, n_b[j], len(a)), np.bincount(j, n_a[i], len(b))])
            j = j + len(a)
        near = keys[local_components(len(keys), i, j)]
        return pd.DataFrame({"key": keys, "n_links": links.astype(np.int64), "near": near})[links > 0]

    return tasks.groupBy("dim", "leaf", "low", "high").applyInPandas(compare, "key long, n_links long, near long")


def _first_shared(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, part: int = 1 << 18) -> np.ndarray:
    """For pairs of rows, the smallest leaf in both of their lists."""
    if not len(i):
        return np.zeros(0, np.int64)
    none = np.iinfo(np.int64).max
    wide = [np.full((len(x), max(map(len, x))), fill) for x, fill in ((a, none), (b, none - 1))]
    for table, lists in zip(wide, (a, b)):
        for row, leaves in zip(table, lists):
            row[: len(leaves)] = leaves
    out = np.full(len(i), none)
    for at in range(0, len(i), part):
        left, right = wide[0][i[at : at + part]], wide[1][j[at : at + part]]
        for k in range(left.shape[1]):
            shared = (left[:, k : k + 1] == right).any(1)
            out[at : at + part] = np.minimum(out[at : at + part], np.where(shared, left[:, k], none))
    return out


def vector_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Leaves aim at ``leaf`` vectors; one with more than ``block`` is compared in parts of that size.

    ``n_links``: other vectors found with a cosine of ``threshold`` or more; ``component_id``: smallest id
    that links lead to; ``kept``: whether that is the vector itself. Unusable vectors link with nothing. Equal vectors link with
    each other. Vectors of different lengths never link.
    """
    vectors = vectors.select("vec_id", "embedding")
    distinct = materialize(unit_vectors(vectors))
    found = materialize(near_pairs_by_leaf(distinct, threshold, leaf, block))
    components = connected_components(found.select(F.col("key").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("key").agg(F.sum("n_links").alias("links"))
    groups = (distinct.join(links, "key", "left").join(components, F.col("key") == F.col("node"), "left")
              .select("key", F.col("vector").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                      F.coalesce("component", "key").alias("component_id")))
    rows = vectors.withColumn("vector", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)))
    return (rows.join(groups, F.col("vector") == F.col("of"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
