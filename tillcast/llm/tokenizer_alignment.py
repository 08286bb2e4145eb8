"""How two tokenizers cut the same texts: groups of tokens that end together, and how common each pairing is.

Texts are shuffled whole, so that each distinct one is encoded and aligned once and counts as often as it occurs. Tokens
of the two vocabularies are linked where they share a byte. A pair of ids counts the documents in which it is linked.
Blocks of texts send their distinct pairs to one part for each first id (see ``exchange``), which adds them up, finds the
most common partner and answers. The measures then go back to the documents by the digest of their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import text_blocks
from tillcast.llm.exchange import by_part, cut_sizes, pack, unpack
from tillcast.llm.pieces import PieceStore, spaced_encoder
from tillcast.sources.storage import materialize

BLOCK_BYTES = 2 << 20
#: A text with more than this share of all documents is dealt out over several tasks; fewer than so many texts can have it.
HOT_TEXTS = 1_000
HOT_TASKS = 64
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
COLUMNS = ", ".join(f"{c} long" for c in MEASURES)


class ByteLevel:
    """A vocabulary of the ``tokenizers`` library whose entries spell bytes as letters. Special strings are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        vocabulary = Tokenizer.from_file(path)
        # Bytes with a visible Latin-1 letter stand for themselves; the others follow from code point 256 on.
        visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        hidden = [b for b in range(256) if b not in visible]
        letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        entries = [vocabulary.id_to_token(i) or "" for i in range(vocabulary.get_vocab_size())]
        self.spelling = [bytes(map(letters.get, e)) if all(c in letters for c in e) else e.encode() for e in entries]
        self.store = PieceStore(spaced_encoder(path, plain=True), spaced=True)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space before it."""
        self.store.trim()
        codes = [self.store.codes(self.store.split("x " + t)[1:]) for t in texts]  # what follows a word keeps its space
        self.store.settle()
        return [self.store.join(c).astype(np.int64) for c in codes]


class Pieces:
    """A ``sentencepiece`` vocabulary, which puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        pieces = [(self.library.id_to_piece(i), self.library.is_byte(i)) for i in range(self.library.get_piece_size())]
        self.spelling = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.library.encode(texts, num_threads=1)]


class Aligner:
    """Two vocabularies, the length of each of their tokens, and how ids are written in groups."""

    def __init__(self, file_a: str, file_b: str):
        self.a, self.b = ByteLevel(file_a), Pieces(file_b)
        self.bytes_a, self.bytes_b = (np.fromiter(map(len, v.spelling), np.int64) for v in (self.a, self.b))
        sizes = ((len(self.a.spelling), b"|"), (len(self.b.spelling), b";"))
        self.written = [b"%d%s" % (i, mark) for n, last in sizes for i in range(n) for mark in (b",", last)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Which texts both vocabularies spell byte by byte, and the ids of those."""
        a, b = self.a.encode(texts), self.b.encode(texts)
        same = np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            wanted = b" " + text.encode()
            same[i] = all(b"".join(map(v.spelling.__getitem__, ids.tolist())) == wanted for v, ids in ((self.a, a[i]), (self.b, b[i])))
        return same, [x for x, s in zip(a, same) if s], [x for x, s in zip(b, same) if s]


@cache
def aligner(file_a: str, file_b: str) -> Aligner:
    return Aligner(file_a, file_b)


def align(by: Aligner, rows_a: list[np.ndarray], rows_b: list[np.ndarray], copies: np.ndarray) -> dict:
    """Groups and links of texts with the given ids: arrays per text, and the distinct pairs of all of them.

    As tokens cover a text without gaps, each stretch between neighbouring token ends belongs to one token of either
    side, and each pair that overlaps shares exactly one stretch.
    """
    a, b = np.concatenate(rows_a), np.concatenate(rows_b)
    n_a, n_b = (np.fromiter(map(len, rows), np.int64) for rows in (rows_a, rows_b))
    ends_a, ends_b = np.cumsum(by.bytes_a[a]), np.cumsum(by.bytes_b[b])
    ends = np.zeros((3, int(ends_a[-1]) + 1), bool)  # where tokens of either side and texts end, by byte
    ends[0, ends_a] = ends[1, ends_b] = ends[2, ends_a[np.cumsum(n_a) - 1]] = True
    both, stretches = ends[0] & ends[1], np.flatnonzero(ends[0] | ends[1])
    before_a, before_b, text, group = (np.cumsum(x, dtype=np.int32) - x for x in (*ends, both))  # how many end earlier
    pairs = a[before_a[stretches]] << 32 | b[before_b[stretches]]
    keys, rank = np.unique(pairs, return_inverse=True)
    held, times = np.unique(text[stretches] * len(keys) + rank, return_counts=True)
    holder, held = np.divmod(held, len(keys))

    group_a, group_b = group[ends_a], group[ends_b]
    shared = np.flatnonzero(both)
    codes = np.empty(len(a) + len(b), np.int64)  # the ids of a group, first those of one side and then those of the other
    codes[np.arange(len(a)) + np.r_[0, before_b[shared] + 1][group_a]] = 2 * a + both[ends_a]
    codes[np.arange(len(b)) + before_a[shared][group_b] + 1] = 2 * (len(by.bytes_a) + b) + both[ends_b]
    cuts = np.cumsum(n_a + n_b)
    written = [b"".join(map(by.written.__getitem__, codes[lo:hi].tolist()))[:-1] for lo, hi in zip(cuts - n_a - n_b, cuts)]
    per_text = len(n_a)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text[shared], minlength=per_text),
        "n_links": np.bincount(text[stretches], minlength=per_text), "groups": [hashlib.sha256(w).hexdigest() for w in written],
        "keys": keys, "counts": np.bincount(held, copies[holder], len(keys)).astype(np.int64),
        "n_held": np.bincount(holder, minlength=per_text), "held": held, "times": times}


LONGS = pa.list_(pa.int64())
ALIGNED = pa.schema([
    ("block", pa.int64()), ("digests", pa.list_(pa.binary())), ("copies", LONGS), ("n_a", LONGS), ("n_b", LONGS), ("n_groups", LONGS),
    ("n_links", LONGS), ("groups", pa.list_(pa.string())), ("n_held", LONGS), ("held", pa.binary()), ("times", pa.binary()),
    ("asks", pa.list_(pa.struct([("part", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])))])
ALIGNED_SQL = """block long, digests array<binary>, copies array<long>, n_a array<long>, n_b array<long>, n_groups array<long>,
    n_links array<long>, groups array<string>, n_held array<long>, held binary, times binary,
    asks array<struct<part: long, n: long, keys: binary, counts: binary>>"""


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of ``docs``.

    ``file_a``: a byte-level vocabulary of ``tokenizers``; ``file_b``: a ``sentencepiece`` model. ``n_best`` counts links
    whose pair is the most common one of its first id, ``count_sum`` adds up the pairs' counts over all links.
    A null or empty text, or one that either vocabulary can't spell exactly, has zeros and an empty digest. Repeated rows
    count as documents of their own.
    """
    _, parts = cut_sizes(docs)

    def align_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by = aligner(file_a, file_b)
        for block in text_blocks(batches, BLOCK_BYTES):
            texts = block.column("text").to_pylist()
            same, a, b = by.encode(texts)
            if not same.any():
                continue
            copies = block.column("copies").to_numpy()[same]
            found = align(by, a, b, copies)
            digests = [hashlib.sha256(t.encode()).digest() for t, s in zip(texts, same) if s]
            asks = [{"part": p, "n": len(at), "keys": found["keys"][at].tobytes(), "counts": pack(found["counts"][at])}
                    for p, at in by_part((found["keys"] >> 32) % parts)]
            row = {"block": int.from_bytes(digests[0][:8], "little", signed=True), "digests": digests, "copies": copies,
                   **{c: found[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_held")},
                   "held": pack(found["held"]), "times": pack(found["times"]), "asks": asks}
            yield pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()}, schema=ALIGNED)

    def answer(group: pa.Table) -> pa.Table:
        sizes = group["n"].to_numpy()
        keys = np.frombuffer(b"".join(group["keys"].to_pylist()), np.int64)
        counts = np.concatenate([unpack(c, n) for c, n in zip(group["counts"].to_pylist(), sizes)])
        distinct, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, counts, len(distinct)).astype(np.int64)
        _, starts, first = np.unique(distinct >> 32, return_index=True, return_inverse=True)
        best = totals == np.maximum.reduceat(totals, starts)[first]
        return pa.table({"block": group["block"], "part": group["part"],
                         "totals": pa.array([pack(t) for t in np.split((2 * totals + best)[inverse], np.cumsum(sizes)[:-1])], pa.binary())})

    def measure(block: pa.Table, answered: pa.Table) -> pa.Table:
        row = {name: block[name][0] for name in block.column_names}
        sent = dict(zip(answered["part"].to_pylist(), answered["totals"].to_pylist()))
        asks = row["asks"].as_py()
        keys = np.frombuffer(b"".join(ask["keys"] for ask in asks), np.int64)
        totals = np.concatenate([unpack(sent[ask["part"]], ask["n"]).astype(np.int64) for ask in asks])
        totals = totals[np.argsort(keys)]  # pairs are numbered in rising order
        n_held = row["n_held"].values.to_numpy()
        held, times = unpack(row["held"].as_py(), n_held.sum()), unpack(row["times"].as_py(), n_held.sum()).astype(np.int64)
        starts = np.cumsum(n_held) - n_held
        return pa.table({"digest": row["digests"].values, "copies": row["copies"].values,
                         **{c: row[c].values for c in ("n_a", "n_b", "n_groups", "n_links")},
                         "n_best": np.add.reduceat(times * (totals[held] & 1), starts),
                         "count_sum": np.add.reduceat(times * (totals[held] >> 1), starts), "groups_sha256": row["groups"].values})

    distinct = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = materialize(distinct.mapInArrow(align_texts, ALIGNED_SQL))
    answers = aligned.select("block", F.inline("asks")).groupBy("part").applyInArrow(answer, "block long, part long, totals binary")
    measures = materialize(aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        measure, f"digest binary, copies long, {COLUMNS}, groups_sha256 string"))

    # A text with very many copies is dealt out over several tasks, so its measures are needed in each.
    total = measures.agg(F.sum("copies")).first()[0] or 0
    hot = measures.where(F.col("copies") * HOT_TEXTS > total).select(F.col("digest").alias("hot"))
    rows = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    dealt = rows.join(F.broadcast(hot), F.col("digest") == F.col("hot"), "left").select(
        "doc_id", "digest", F.when(F.col("hot").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(HOT_TASKS))).otherwise(0).alias("share"))
    shares = F.when(F.col("copies") * HOT_TEXTS > total, HOT_TASKS - 1).otherwise(0)
    spread = measures.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares.cast("long"))))
    return dealt.join(spread, ["digest", "share"], "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in MEASURES], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
