"""Whitened embeddings against a covariance of whole-number fractions."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tillcast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, x string, size int, component string"


def vectors(spark, rows):
    """Vectors with columns that clash with names the operator uses."""
    return spark.createDataFrame([(i, v, "x", 0, "c") for i, v in rows], SCHEMA)


def fit(rows):
    """Distinct integer vectors, their sums, and their exact covariance."""
    x = sorted({tuple(math.floor(256 * c) for c in v) for v in rows})
    n, dims = len(x), range(len(x[0]))
    sums = [sum(v[i] for v in x) for i in dims]
    return n, sums, np.array([[float(Fraction(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in x), n**3)) for j in dims] for i in dims])


def test_components_against_exact_covariance(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0.3 * k, 0.1 + k) for k in range(6)]) for i in range(300)]
    rows += [(400 + i, rows[0][1]) for i in range(50)] + [(1, rows[1][1]), (None, rows[2][1])]
    odd = [(500, None), (501, [None] * 6), (502, [math.nan] + [0.0] * 5), (503, [math.inf] + [0.0] * 5), (504, [])]
    n, sums, covariance = fit([v for _, v in rows])
    values, axes = np.linalg.eigh(covariance)
    got = whiten(vectors(spark, rows + odd).repartition(7)).collect()
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    by_id = dict(rows)
    signs = {}
    for r in got:
        x = [math.floor(256 * c) for c in by_id[r.vec_id]]
        assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        value, axis = values[-r.component], axes[:, -r.component]
        wanted = sum((a - s / n) * c for a, s, c in zip(x, sums, axis)) / math.sqrt(value)
        sign = signs.setdefault(r.component, 1 if r.whitened * wanted >= 0 else -1)
        assert r.whitened == pytest.approx(sign * wanted, abs=1e-9)
        assert r.explained == pytest.approx(value / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9


def test_lengths_are_whitened_apart(spark):
    rng = random.Random(5)
    short = [(i, [rng.random(), rng.random()]) for i in range(40)]
    long = [(100 + i, [rng.random() for _ in range(5)]) for i in range(30)]
    got = whiten(vectors(spark, short + long)).collect()
    assert {(r.vec_id < 100, r.component, r.n) for r in got} == {*((True, k, 40) for k in (1, 2)), *((False, k, 30) for k in (1, 2, 3, 4))}


def test_huge_numbers_and_missing_variance(spark):
    huge = [(i, [1e300 if i % 2 else -1e300, float(i)]) for i in range(6)]
    got = whiten(vectors(spark, huge)).collect()
    assert {r.vec_id for r in got} == set(range(6)) and all(r.deviation is None for r in got)
    assert whiten(vectors(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])).count() == 0
    assert whiten(vectors(spark, huge).limit(0)).count() == 0
