"""Token groups and links against a comparison of all token pairs of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from tests.llm.rows import prose, table, texts
from tillcast.llm import tokenizer_alignment as ta


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(vocabulary, text):
    at, out = 0, []
    for i in vocabulary.encode([text])[0]:
        out.append((at, at + len(vocabulary.spelling[i]), i))
        at = out[-1][1]
    return out, b"".join(vocabulary.spelling[i] for _, _, i in out)


def test_ids_equal_the_library(files):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(files[0])
    library.encode_special_tokens = True
    odd = [t for t in texts() if t] + ["\n", " ", "a\n", "\n a", "a  b", " a", "it's <|endoftext|> x", "a\u00a0b", "a\tb \n\n c", "1 2,3", "x \u2003y"]
    assert [list(ids) for ids in ta.ByteLevel(files[0]).encode(odd)] == [library.encode(" " + t, add_special_tokens=False).ids for t in odd]


def by_pairs(rows, files):
    a, b = ta.ByteLevel(files[0]), ta.Pieces(files[1])
    linked, out = [], []
    for _, text in rows:
        (x, spelt_x), (y, spelt_y) = (spans(v, text) for v in (a, b)) if text else (([], b""), ([], b""))
        good = text and spelt_x == spelt_y == b" " + text.encode()
        linked.append([(i, j) for s, e, i in x for u, v, j in y if s < v and u < e] if good else [])
        groups, gx, gy, last = [], x, y, 0
        for end in sorted({e for _, e, _ in x} & {e for _, e, _ in y}) if good else []:
            groups.append(",".join(str(i) for _, e, i in gx if last < e <= end) + "|" + ",".join(str(i) for _, e, i in gy if last < e <= end))
            last = end
        out.append([len(x), len(y), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()] if good else [0, 0, 0, ""])
    seen = Counter(p for pairs in linked for p in set(pairs))
    best = Counter()
    for (i, _), n in seen.items():
        best[i] = max(best[i], n)
    return [(doc, *o[:3], len(pairs), sum(seen[p] == best[p[0]] for p in pairs), sum(seen[p] for p in pairs), o[3])
            for (doc, _), o, pairs in zip(rows, out, linked)]


def test_alignment_against_all_token_pairs(spark, files, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_BYTES", 3_000)
    rows = [(i, t) for i, t in enumerate(texts()) if len(t or "") < 5_000] + [(None, "one"), (3, "one"), (60, "▁x"), (61, " two  spaces\r\n"), (62, "<s> [INST]</s>")]
    rows += [(100 + i, prose(i % 9, 40)) for i in range(30)]
    got = ta.align_tokenizers(table(spark, rows), *files).collect()
    assert sorted(map(tuple, got), key=str) == sorted(by_pairs(rows, files), key=str)


def test_long_and_missing_texts(spark, files):
    got = ta.align_tokenizers(table(spark), *files)
    assert got.count() == table(spark).count()
    assert ta.align_tokenizers(table(spark).limit(0), *files).count() == 0
    assert {tuple(r)[1:] for r in ta.align_tokenizers(table(spark, [(1, None), (2, "")]), *files).collect()} == {(0, 0, 0, 0, 0, 0, "")}
