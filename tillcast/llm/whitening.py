"""Whitening of embeddings from exact integer cross-products.

Vectors are rounded down to integers and each distinct one counts once. Their cross-products come from bit
planes: bit p of one dimension, over many rows, is packed into words, and the popcount of two such rows ANDed
counts the vectors in which both bits are set. Weighted by the bits' values, the counts add up to the exact
cross-product, whatever the order in which tasks finish. The covariance is centred as integers, so nothing
cancels before the eigenvectors are taken.

The driver receives sums per pair of dimensions, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.sources.storage import materialize

SCALE = 256
COMPONENTS = 4
#: Vectors whose bits are packed together.
ROWS = 8_192
#: Counts of bits whose values differ by less than 2**LIMB are added up in one 64-bit number.
LIMB = 12
LARGEST = float(2**63)


def usable(vector: Column) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def as_integers(vector: Column, scale: int = SCALE) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _by_size(batch: pa.RecordBatch, name: str = "x") -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """The vectors of each length in a batch, as a matrix, and their rows."""
    sizes = batch.column(name).value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = batch if (sizes == size).all() else batch.take(pa.array(np.flatnonzero(sizes == size)))
        yield size, _rows(rows.column(name), size), rows


def bit_planes(values: np.ndarray, low: int) -> list[np.ndarray]:
    """Bit p of every column of ``values`` above ``low``, as one packed row of words per column.

    A last column of ones is added, whose products with the others are their sums.
    """
    above = np.ones((values.shape[1] + 1, -(-len(values) // 64) * 64), np.uint64)
    above[:, len(values):] = 0
    above[:-1, : len(values)] = values.T.astype(np.uint64) - np.uint64(low % 2**64)  # wraps to the true difference
    bits = int(above.max()).bit_length()
    return [np.packbits((above >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64) for p in range(bits)]


def add_products(totals: dict[int, np.ndarray], planes: list[np.ndarray]) -> None:
    """Add the cross-products of all columns to ``totals``: sums by limb of the bits' values."""
    for p, left in enumerate(planes):
        for q, right in enumerate(planes[: p + 1]):
            used, other = np.flatnonzero(left.any(1)), np.flatnonzero(right.any(1))
            counts = np.zeros((len(left), len(left)), np.int64)
            for i in used:
                counts[i, other] = np.bitwise_count(left[i] & right[other]).sum(1, dtype=np.int64)
            if p != q:
                counts = counts + counts.T
            limb, shift = divmod(p + q, LIMB)
            totals[limb] = totals.get(limb, 0) + (counts << shift)


def cross_products(vectors: DataFrame, low: int) -> DataFrame:
    """``size, limb, cell, total``: exact sums of products of dimensions over the integer vectors ``x``."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, dict[int, np.ndarray]] = {}
        for batch in batches:
            for size, x, _ in _by_size(batch):
                for at in range(0, len(x), ROWS):
                    add_products(found.setdefault(size, {}), bit_planes(x[at : at + ROWS], low))
        for size, totals in found.items():
            for limb, total in totals.items():
                cells = np.flatnonzero(np.triu(total))
                yield pa.RecordBatch.from_pydict({
                    "size": np.full(len(cells), size, np.int32), "limb": np.full(len(cells), limb, np.int32),
                    "cell": cells, "total": total.ravel()[cells]})

    return (vectors.select("x").mapInArrow(scatter, "size int, limb int, cell long, total long")
            .groupBy("size", "limb", "cell").agg(F.sum("total").alias("total")))


@dataclass
class Whitening:
    """What turns integer vectors of one length into whitened components."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float

    @staticmethod
    def of(products: np.ndarray, low: int, most: int) -> Whitening:
        """From exact products of the columns above ``low``, the last column being ones."""
        n, sums = products[-1, -1], products[:-1, -1]
        centred = n * products[:-1, :-1] - np.multiply.outer(sums, sums)
        covariance = np.array([[c / n**2 for c in row] for row in centred], np.float64)
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-values, kind="stable")[:most]
        trace = float(np.trace(covariance))
        order = order[values[order] > trace * len(values) * np.finfo(float).eps]
        return Whitening(n, [int(s) + n * low for s in sums], vectors[:, order], values[order], trace)

    def project(self, x: np.ndarray) -> np.ndarray:
        means = np.array([s / self.n for s in self.sums])
        return (x - means) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Sum of (n x - S)^2 over the dimensions of each row; masked where it does not fit into 64 bits."""
        about = ((self.n * x.astype(np.float64) - np.array(self.sums, np.float64)) ** 2).sum(1)
        exact = np.array([s % 2**64 for s in self.sums], np.uint64)
        apart = np.uint64(self.n) * x.astype(np.uint64) - exact  # modulo 2**64, as is the sum
        return np.ma.masked_array((apart * apart).sum(1, dtype=np.uint64).view(np.int64), about >= LARGEST * (1 - 1e-9))


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each vector length found in ``x`` of ``distinct``."""
    low = distinct.agg(F.min(F.array_min("x"))).first()[0]
    if low is None:
        return {}
    products: dict[int, np.ndarray] = {}
    for size, limb, cell, total in cross_products(distinct, low).toArrow().to_pandas().itertuples(index=False, name=None):
        table = products.setdefault(size, np.zeros((size + 1, size + 1), object))
        i, j = divmod(cell, size + 1)
        table[i, j] += int(total) << (LIMB * limb)
    return {size: Whitening.of(np.where(np.tri(size + 1, k=-1, dtype=bool), table.T, table), low, components)
            for size, table in products.items()}


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per usable row and component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Rows whose vector is null, empty, or
    holds null or non-finite components are left out; repeated rows and null ids each give their own rows. Vectors of
    different lengths are whitened apart. Components without variance can't be scaled to one and are left out, so a
    table of equal vectors gives no rows. ``deviation`` is null where the exact value needs more than 64 bits.
    ``identity_error`` is measured: the whitened fit list's largest departure from unit covariance.
    """
    rows = vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0)).select("vec_id", as_integers(F.col("embedding"), scale).alias("x"))
    distinct = materialize(rows.select("x").distinct())
    models = fit_whitening(distinct, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, x, found in _by_size(batch):
                model = models[size]
                whitened, deviations = model.project(x), model.deviations(x)
                for k, value in enumerate(model.values):
                    yield pa.RecordBatch.from_pydict({
                        "vec_id": found.column("vec_id"), "size": np.full(len(x), size, np.int32),
                        "component": np.full(len(x), k + 1, np.int32), "n": np.full(len(x), model.n),
                        "deviation": pa.array(deviations.data, mask=np.ma.getmaskarray(deviations)),
                        "whitened": whitened[:, k], "explained": np.full(len(x), value / model.trace)})

    def white(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, x, _ in _by_size(batch):
                yield pa.RecordBatch.from_pydict({"size": np.full(len(x), size, np.int32),
                                                  "white": pa.array(list(models[size].project(x)), pa.list_(pa.float64()))})

    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    errors = (distinct.mapInArrow(white, "size int, white array<double>").groupBy("size")
              .agg(F.greatest(F.lit(0.0), *[F.abs(F.covar_pop(F.get("white", F.lit(i)), F.get("white", F.lit(j))) - float(i == j)) for i, j in pairs])
                   .alias("identity_error")))
    found = {r["size"]: r["identity_error"] for r in errors.collect()}
    error = F.coalesce(*[F.when(F.col("size") == size, F.lit(e)) for size, e in found.items()], F.lit(0.0))
    schema = "vec_id long, size int, component int, n long, deviation long, whitened double, explained double"
    return rows.mapInArrow(project, schema).withColumn("identity_error", error).drop("size")
