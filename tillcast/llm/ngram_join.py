"""Near-duplicate texts: a Jaccard join on word n-grams by MinHash banding.

Texts with the same n-grams form a class and are compared once. Each class gets a MinHash signature, cut into
bands; the number of bands and of rows in each follows from the wanted recall. Classes that share
a band are candidates. Groups of classes that candidates connect are then verified on their full n-gram sets. A large
group is compared in blocks, and each pair of blocks is a piece of work of its own, so that no task gathers a
whole group and no pair is ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import map_texts
from tillcast.llm.components import connected_components, local_components
from tillcast.llm.words import hash_windows, hash_words, mix, word_places
from tillcast.sources.storage import materialize

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 144
BLOCK = 400
COLUMNS = 4096


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with the wanted probability, with as many rows as ``most`` hashes allow."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)) if threshold < 1 else 1, 1)
    for rows in range(2, most + 1):
        share = threshold**rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-share)) if share < 1 else 1
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def ngram_sets(texts: pa.Array, n: int = NGRAM) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted hashes. A shorter text is one n-gram by itself, an empty one has none."""
    data, starts, ends, counts = word_places(texts)
    words = hash_words(data, starts, ends)
    grams = hash_windows(words, n)
    stops = np.cumsum(counts)
    out = []
    for a, b in zip((stops - counts).tolist(), stops.tolist()):
        out.append(np.unique(grams[a : b - n + 1]) if b - a >= n else mix(hash_windows(words[a:b], b - a) + np.uint64(b - a)) if b > a else words[:0])
    return out


def set_key(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a set of n-grams."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))])).astype(np.int64)[0])


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, ngrams_key, bands``: a hash of each text's n-gram set and of each band; null without words."""
    rng = np.random.default_rng(5)
    factors, offsets = rng.integers(0, 1 << 63, (2, bands * rows, 1)).astype(np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    salt = np.arange(bands, dtype=np.uint64)

    def work(block: pa.RecordBatch) -> dict:
        keys, found = [], []
        for grams in ngram_sets(block.column("text"), n):
            if not len(grams):
                keys.append(None)
                found.append(None)
                continue
            lowest = np.full(bands * rows, np.iinfo(np.uint64).max)
            for at in range(0, len(grams), 1024):
                np.minimum(lowest, ((grams[at : at + 1024] ^ offsets) * factors).min(1), out=lowest)
            keys.append(set_key(grams))
            found.append(mix(hash_windows_by_row(lowest.reshape(bands, rows)) + salt).astype(np.int64))
        return {"doc_id": block.column("doc_id"), "ngrams_key": pa.array(keys, pa.int64()), "bands": pa.array(found, pa.list_(pa.int64()))}

    return map_texts(docs, work, "doc_id long, ngrams_key long, bands array<long>")


def hash_windows_by_row(table: np.ndarray) -> np.ndarray:
    """One hash for each row of a table of numbers."""
    out = np.zeros(len(table), np.uint64)
    for column in table.T:
        out = mix(out ^ column)
    return out


def _compare(sets: list[np.ndarray], sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, from products of 0/1 tables over the n-grams that two sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    owner, gram = owner[shared[gram]], column[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(gram, [low, low + COLUMNS])
        table = np.zeros((n, min(COLUMNS, int(shared.sum()) - low)), np.float32)
        table[owner[a:b], gram[a:b] - low] = 1
        common += table @ table.T
    return common / (sizes[:, None] + sizes - common.astype(np.float64)) >= threshold


def verified_links(candidates: DataFrame, n: int = NGRAM, threshold: float = THRESHOLD) -> DataFrame:
    """``ngrams_key, n_links, near`` from rows ``group, low, high, block, ngrams_key, copies, text``.

    Rows of one ``group, low, high`` are two blocks (or one) to compare. ``near`` is a class that
    the links found there lead to.
    """
    keys = ["group", "low", "high"]

    def links(part: pa.Table) -> dict | None:
        key, copies, block = (part.column(c).to_numpy() for c in ("ngrams_key", "copies", "block"))
        sets = ngram_sets(part.column("text").combine_chunks(), n)
        # rows may repeat, and other texts may have the same id
        _, first = np.unique(key, return_index=True)
        if len(first) < len(key):
            right = np.flatnonzero([set_key(s) == k for s, k in zip(sets, key)])
            first = right[np.unique(key[right], return_index=True)[1]]
            key, copies, block, sets = key[first], copies[first], block[first], [sets[i] for i in first]
        if len(key) < 2:
            return None
        near = np.triu(_compare(sets, np.array(list(map(len, sets))), threshold), 1)
        if part.column("low")[0].as_py() != part.column("high")[0].as_py():
            near &= block[:, None] != block  # pairs within a block are compared elsewhere
        i, j = np.nonzero(near)
        linked = np.bincount(i, copies[j], len(key)) + np.bincount(j, copies[i], len(key))
        some = linked > 0
        return {"ngrams_key": key[some], "n_links": linked[some].astype(np.int64), "near": key[local_components(len(key), i, j)][some]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of the piece of work that the last batch ended in
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.array([batch.column(k).to_numpy() for k in keys])
            cuts = [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(0)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if waiting and (ids[:, a] != last).any():
                    if found := links(pa.Table.from_batches(waiting)):
                        yield pa.RecordBatch.from_pydict(found)
                    waiting = []
                waiting.append(batch.slice(a, b - a))
                last = ids[:, a]
        if waiting and (found := links(pa.Table.from_batches(waiting))):
            yield pa.RecordBatch.from_pydict(found)

    return (candidates.select(*keys, "block", "ngrams_key", "copies", "text").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "ngrams_key long, n_links long, near long"))


def ngram_join(docs: DataFrame, n: int = NGRAM, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links, kept`` for each row of ``docs`` (``doc_id``, ``text``).

    ``n_links``: other rows whose n-gram sets have a Jaccard similarity of ``threshold`` or more;
    ``class_id``: smallest ``doc_id`` that links lead to; ``kept``: whether that is the row's own. Null
    texts and those without a word link with nothing. Repeated rows are copies of each other. A row without an id only counts as
    a copy of rows that have one.
    """
    docs = docs.select("doc_id", "text")
    known = materialize(signatures(docs, n, *choose_bands(threshold, recall)))
    classes = (known.where("ngrams_key is not null").groupBy("ngrams_key")
               .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    classes = materialize(classes.where("doc_id is not null"))
    banded = classes.select("ngrams_key", F.explode("bands").alias("band"))
    meets = banded.groupBy("band").agg(F.min("ngrams_key").alias("first"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(meets, "band").select(F.col("ngrams_key").alias("a"), F.col("first").alias("b"))
    groups = connected_components(pairs).withColumnRenamed("component", "group")
    blocks = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    placed = (classes.drop("bands").join(groups, F.col("ngrams_key") == F.col("node")).join(blocks, "group")
              .withColumn("block", F.pmod(F.xxhash64("ngrams_key"), "blocks")))
    texts = docs.join(placed, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = materialize(verified_links(texts.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}), n, threshold))
    linked = connected_components(found.select(F.col("ngrams_key").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("ngrams_key").agg(F.sum("n_links").alias("links"))
    members = (classes.drop("bands").join(links, "ngrams_key", "left").join(linked, F.col("ngrams_key") == F.col("node"), "left")
               .select("ngrams_key", "doc_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "ngrams_key").alias("component")))
    firsts = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    result = members.drop("doc_id").join(firsts, "component")
    return (known.select("doc_id", "ngrams_key").join(result, "ngrams_key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))
