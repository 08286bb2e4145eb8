"""Text scores against the smoothing formula applied token by token."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import prose, table, texts
from tillcast.llm import exchange
from tillcast.llm.lm_scoring import score_texts

def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 1


def tokens(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    return [w for w in text.split(" ") if w] + [None]


def formula(rows, strengths):
    """(base score, score) of each row, from counters over the rows that aren't held out."""
    held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    seen = Counter(tuple(t[i : i + k]) for (_, text), out in zip(rows, held) if not out
                   for t in [tokens(text)] for k in range(1, len(strengths) + 2) for i in range(len(t) - k + 1))
    single = {g: c for g, c in seen.items() if len(g) == 1}
    n, v = sum(single.values()), len(single)

    def chance(gram):
        if len(gram) == 1:
            return (single.get(gram, 0) + 0.5) / (n + 0.5 * (v + 1))
        m = strengths[len(gram) - 2]
        return (seen[gram] + m * chance(gram[1:])) / (seen[gram[:-1]] + m)

    out = []
    for (i, text), h in zip(rows, held):
        t = tokens(text)
        out.append((i, h, len(t), sum((w,) in single for w in t), n, sum(math.log10(chance((w,))) for w in t),
                    sum(math.log10(chance(tuple(t[max(0, k - len(strengths)) : k + 1]))) for k in range(len(t)))))
    return out


@pytest.mark.parametrize("strengths", [(300.0, 5.0), (2.0,), (4.0, 3.0, 2.0)])
def test_scores_against_the_formula(spark, monkeypatch, strengths):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 20_000)
    rows = list(enumerate(texts())) + [(100 + i, prose(i % 40, 30 + i).title()) for i in range(90)] + [(None, prose(9, 60)), (3, "one")]
    got = sorted(map(tuple, score_texts(table(spark, rows), held_out(), strengths).collect()), key=str)
    for a, b in zip(got, sorted(formula(rows, strengths), key=str), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_without_rows_or_training_rows(spark):
    assert score_texts(table(spark).limit(0), held_out()).count() == 0
    assert {(r.n_known, r.base_score, r.score) for r in score_texts(table(spark), F.lit(True)).collect()} == {(0, 0.0, 0.0)}
