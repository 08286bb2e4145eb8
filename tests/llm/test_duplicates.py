import hashlib
import math
import random

import numpy as np
import pytest

from tests.llm.rows import prose, table
from tillcast.llm import exchange
from tillcast.llm.components import connected_components
from tillcast.llm.ngram_join import choose_bands, ngram_join
from tillcast.llm.repeated_passages import repeat_report
from tillcast.llm.vector_duplicates import plan_trees, vector_duplicates


def test_bands_reach_the_wanted_recall():
    bands, rows = choose_bands(0.8, 0.999, 144)
    assert bands * rows <= 144 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_similar_texts_against_all_pairs(spark):
    base = [prose(i, 120) for i in range(6)]
    rng = random.Random(3)
    rows = []
    for i in range(60):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(90, None), (91, ""), (92, "a b"), (93, "a b"), (94, "a b c")]
    grams = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t in rows if (w := (t or "").split())}
    near = {i: {j for j in grams if j != i and len(grams[i] & grams[j]) / len(grams[i] | grams[j]) >= 0.8} for i in grams}
    got = {r.doc_id: r for r in ngram_join(table(spark, rows)).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(near.get(i, ())) for i, _ in rows}
    for i, others in near.items():
        assert all(got[i].class_id == got[j].class_id for j in others)
    assert all(r.kept == (r.class_id == i) for i, r in got.items())


@pytest.mark.parametrize("limit", [None, 0])
def test_similar_texts_of_odd_rows(spark, limit):
    docs = table(spark) if limit is None else table(spark).limit(0)
    assert ngram_join(docs).count() == docs.count()


@pytest.mark.parametrize("part_bytes", [exchange.PART_BYTES, 2_000])
def test_repeats_against_a_scan_in_order(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(exchange, "PART_BYTES", part_bytes)
    rows = [(r.doc_id, r.text) for r in table(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).collect()]
    got = {r.doc_id: r for r in repeat_report(table(spark, rows)).collect()}
    seen = set()
    for doc, text in sorted(rows):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept_sha256) == (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_repeats_in_rows_that_share_an_id(spark):
    shared = [prose(100 + i, 30) for i in range(12)]
    rows = [(i, f"{shared[i]} {prose(i, 9)}") for i in range(12)]
    rows += [(50 + i % 3, f"{prose(200 + i, 5 + i)} {shared[i]} {prose(300 + i, 7)}") for i in range(12)]
    seen, wanted = set(), []
    for doc, text in sorted(rows):
        words = text.split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= {*range(i, i + 20)} if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        wanted.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, repeat_report(table(spark, rows)).collect())) == sorted(wanted)


def test_repeats_of_odd_rows(spark):
    assert repeat_report(table(spark)).count() == table(spark).count()
    assert repeat_report(table(spark).limit(0)).count() == 0


def test_similar_vectors_against_all_pairs(spark):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, 0.12) for x in rng.choice(centres)], 0) for i in range(200)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [math.nan] * 16, 0), (303, [None] * 16, 0), (304, rows[0][1], 0), (305, [1.0, 2.0], 0), (None, rows[0][1], 0)]
    unit = {i: [x / math.hypot(*v) for x in v] for i, v, _ in rows if i is not None and (i < 300 or i in (304, 305))}
    near = {i: sum(i != j and len(a) == len(b) and sum(x * y for x, y in zip(a, b)) >= 0.95 for j, b in unit.items()) for i, a in unit.items()}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_duplicates(vectors).where("vec_id is not null").collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: near.get(i, 0) for i in got}
    assert vector_duplicates(vectors.limit(0)).count() == 0


def test_trees_and_blocks_find_nearly_all_links(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(150, 32))
    x = centres[rng.integers(0, 150, 1_500)] + rng.normal(size=(1_500, 32)) * 0.22
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert plan_trees(1_500, 0.95, 60)[0] >= 5
    got = {r.vec_id: r.n_links for r in vector_duplicates(vectors, leaf=60, block=40).collect()}
    assert all(got[i] <= n for i, n in enumerate(links)) and sum(got.values()) >= 0.99 * links.sum() > 1_000
