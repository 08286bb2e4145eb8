"""Removal of passages that stand elsewhere too, by hashes of word windows.

A passage repeats where its windows of 20 words do. They are found in two steps:

1. Each 20-word window names its smallest 8-word prefix hash. Equal windows name the same one, so windows whose prefix
   stands in one place only can't repeat, and are done.
2. The others are split into parts by the hash of all 20 words. In each part, the first of equal
   windows in order of document and place is the original.

Documents are dealt into groups by id once, and that one exchange serves all steps. The numbers of groups and parts follow the
size of the texts, so that each fits a task's memory however many partitions a shuffle has. Groups
send packed lists instead of single suffixes, and each prefix or window only once however often
it occurs in the group, so that a passage in a third of all documents is no burden to one task.
Windows are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillcast.llm.exchange import cut_sizes
from tillcast.llm.words import hash_windows, hash_words, word_places

WINDOW = 20
PREFIX = 8
LONGS = pa.list_(pa.int64())


class _Group:
    """The windows of a group of documents, ordered by document and text."""

    def __init__(self, docs: pa.Table, window: int, prefix: int):
        self.docs = docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")).combine_chunks()
        self.ids = self.docs.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
        text = self.docs.column("text")
        self.texts = text.chunk(0) if text.num_chunks else pa.array([], text.type)
        self.texts = self.texts.fill_null("")
        self.data, self.starts, self.ends, self.counts = word_places(self.texts)
        self.first = np.cumsum(self.counts) - self.counts
        self.row = np.repeat(np.arange(len(self.counts)), self.counts)
        self.hashes = hash_words(self.data, self.starts, self.ends)
        n = max(0, len(self.row) - window + 1)
        self.whole = np.flatnonzero(self.row[:n] == self.row[window - 1 :]) if n else np.zeros(0, np.int64)
        self.window, self.prefix = window, prefix

    def named_prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window the smallest of its prefix hashes, and where the leftmost such prefix stands."""
        low = hash_windows(self.hashes, self.prefix)
        at = np.arange(len(low))
        span, width = 1, self.window - self.prefix + 1
        while span < width:
            step = min(span, width - span)
            right = low[step:] < low[:-step]
            low, at = np.where(right, low[step:], low[:-step]), np.where(right, at[step:], at[:-step])
            span += step
        return low[self.whole].view(np.int64), at[self.whole]


def _packed(schema: pa.Schema, parts: np.ndarray, columns: dict[str, np.ndarray], **fixed) -> pa.Table:
    """One row for each value of ``parts``, with lists of the entries that have it."""
    order = np.argsort(parts, kind="stable")
    values, begin = np.unique(parts[order], return_index=True)
    offsets = pa.array(np.r_[begin, len(parts)], pa.int32())
    out = {name: pa.ListArray.from_arrays(offsets, pa.array(c[order], pa.int64())) for name, c in columns.items()}
    out |= {"part": pa.array(values, pa.int64())} | {k: pa.array(np.full(len(values), v)) for k, v in fixed.items()}
    return pa.table({f.name: out[f.name] for f in schema}, schema)


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table.column(column)).to_numpy()


def _owners(table: pa.Table) -> np.ndarray:
    """The group that sent each entry of the packed lists."""
    return np.repeat(table.column("part_of").to_numpy(), pc.list_value_length(table.column("keys")).to_numpy())


def _sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'array<long>' if f.type == LONGS else 'boolean' if f.type == pa.bool_() else 'long'}" for f in schema)


ASKED = pa.schema([("part", pa.int64()), ("part_of", pa.int64()), ("keys", LONGS)])
ANSWERED = pa.schema([("part", pa.int64()), ("keys", LONGS)])
SUFFIXES = pa.schema([("part", pa.int64()), ("part_of", pa.int64()), ("keys", LONGS), ("ids", LONGS), ("rows", LONGS), ("places", LONGS), ("known", pa.bool_())])
REPEATS = pa.schema([("part", pa.int64()), ("rows", LONGS), ("places", LONGS)])


def remove_repeats(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX, counts: bool = True) -> DataFrame:
    """``docs`` without each word that a window of ``window`` words covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one; rows with one id count in order of their
    texts. ``text`` keeps the white space before words that stay. With ``counts``, the columns ``n_words`` and ``n_removed`` are
    added, or replace those of that name. Null and short texts stay as they are. A null id counts as the smallest.
    """
    groups, parts = cut_sizes(docs)
    groups = max(groups, parts)
    if counts:
        docs = docs.drop("n_words", "n_removed")
    group_column = "_".join(["group", *docs.columns])  # a name that no column has
    dealt = docs.withColumn(group_column, F.pmod(F.xxhash64("doc_id"), F.lit(groups))).repartition(group_column)

    def number(table: pa.Table) -> int:
        return table.column(group_column)[0].as_py()

    def ask(docs: pa.Table) -> pa.Table:
        """Each prefix that a window names, once if it stands in one place and twice if in more."""
        key, at = _Group(docs, window, prefix).named_prefixes()
        moved = np.r_[True, at[1:] != at[:-1]][: len(at)]
        key, count = np.unique(key[moved], return_counts=True)
        key = np.repeat(key, np.minimum(count, 2))
        return _packed(ASKED, key % parts, {"keys": key}, part_of=number(docs))

    def answer(asked: pa.Table) -> pa.Table:
        """Tell each group which of its prefixes stand in more than one place."""
        key, owner = _flat(asked, "keys"), _owners(asked)
        _, inverse, count = np.unique(key, return_inverse=True, return_counts=True)
        again = count[inverse] > 1
        return _packed(ANSWERED, owner[again], {"keys": key[again]})

    def suffixes(docs: pa.Table, shared: pa.Table) -> pa.Table:
        """The first suffix of each node in this group asks for earlier ones; the others are known to repeat."""
        if not docs.num_rows:
            return SUFFIXES.empty_table()
        group = _Group(docs, window, prefix)
        start = group.whole[np.isin(group.named_prefixes()[0], _flat(shared, "keys"))]
        key = hash_windows(group.hashes, window)[start].view(np.int64)
        row = group.row[start]
        first = np.zeros(len(key), bool)
        first[np.unique(key, return_index=True)[1]] = True
        # rows may share an id, so the row in the group tells which text repeats
        columns = {"keys": key, "ids": group.ids[row], "rows": row, "places": start - group.first[row]}
        asks = _packed(SUFFIXES, key[first] % parts, {k: v[first] for k, v in columns.items()}, part_of=number(docs), known=False)
        known = _packed(SUFFIXES, np.full((~first).sum(), number(docs) % parts), {k: v[~first] for k, v in columns.items()}, part_of=number(docs), known=True)
        return pa.concat_tables([asks, known])

    def nodes(found: pa.Table) -> pa.Table:
        """Of each node's suffixes all but the first repeat it."""
        known = found.filter(found.column("known"))
        rest = found.filter(pc.invert(found.column("known")))
        key, ids, places, owner = _flat(rest, "keys"), _flat(rest, "ids"), _flat(rest, "places"), _owners(rest)
        order = np.lexsort((places, ids, key))
        later = order[np.flatnonzero(np.r_[False, key[order][1:] == key[order][:-1]][: len(order)])]
        out = _packed(REPEATS, owner[later], {"rows": _flat(rest, "rows")[later], "places": places[later]})
        passed = _packed(REPEATS, _owners(known), {"rows": _flat(known, "rows"), "places": _flat(known, "places")})
        return pa.concat_tables([out, passed])

    columns = docs.columns

    def remove(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        group = _Group(docs, window, prefix)
        start = group.first[_flat(repeats, "rows")] + _flat(repeats, "places")
        change = np.bincount(start, minlength=len(group.row) + 1)[: len(group.row) + 1].astype(np.int64)
        change[window:] -= change[:-window].copy() if len(change) > window else 0
        gone = np.cumsum(change)[: len(group.row)] > 0
        removed = np.bincount(group.row[gone], minlength=len(group.counts))
        texts = group.docs.column("text").to_pylist()
        for i in np.flatnonzero(removed):
            texts[i] = _without(group, gone, i)
        out = group.docs.select(columns).set_column(columns.index("text"), "text", pa.array(texts, docs.schema.field("text").type))
        if counts:
            out = out.append_column("n_words", pa.array(group.counts, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))
        return out

    by_part = dealt.groupBy(group_column)
    asked = by_part.applyInArrow(ask, _sql(ASKED))
    shared = asked.groupBy("part").applyInArrow(answer, _sql(ANSWERED))
    found = by_part.cogroup(shared.groupBy("part")).applyInArrow(suffixes, _sql(SUFFIXES))
    repeats = found.groupBy("part").applyInArrow(nodes, _sql(REPEATS))
    schema = StructType([*docs.schema.fields, *([StructField("n_words", LongType()), StructField("n_removed", LongType())] if counts else [])])
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(remove, schema)


def _without(group: _Group, gone: np.ndarray, row: int) -> str:
    """A text without the words marked as gone, each with the white space after it."""
    a, b = group.first[row], group.first[row] + group.counts[row]
    stays = ~gone[a:b]
    starts = group.starts[a:b]
    edges = np.flatnonzero(np.diff(np.r_[False, stays, False].astype(np.int8)))
    ends = np.r_[starts, group.ends[b - 1]]
    return b"".join(group.data[ends[i] : ends[j]].tobytes() for i, j in zip(edges[::2], edges[1::2])).decode().rstrip(" \t\n\r\v\f")


def repeat_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every row; the digest is of the words that stay, joined by single spaces."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs.select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
