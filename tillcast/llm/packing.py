"""Packing of tokenised documents into context windows of several sizes, without padding.

Windows come in tiers, one for each power of two up to the context size. A document's
whole context-size stretches fill long windows by themselves. What is left of it is
routed to the smallest tier that holds it, and the rest of that window is filled from
the shorter tiers: first by the longest piece that fits whole, else by a part cut off
the next longer piece. When no piece is left, the open window is closed as windows of exact powers of
two. Each block of documents is packed by itself, so the work needs no shuffle and no task
holds more than its block. Windows of one tier are dealt evenly over step groups of
about the same number of tokens.
"""

from __future__ import annotations

import zlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillcast.llm.batches import TaskValue, map_texts
from tillcast.llm.pieces import PieceStore, spaced_encoder

CONTEXT = 1024
STEP_TOKENS = 65_536

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, context long, step_group long")


def pack_lengths(lengths: list[int], context: int = CONTEXT) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length); each one's total is a power of two.

    ``context`` is a power of two. Every token of every document lies in exactly one piece.
    """
    windows: list[list[tuple[int, int, int]]] = []
    waiting: list[list[tuple[int, int]]] = [[] for _ in range(context)]
    mask = 0  # bit n is set while a piece of n tokens waits

    def put(doc: int, start: int, length: int) -> None:
        nonlocal mask
        waiting[length].append((doc, start))
        mask |= 1 << length

    def take(length: int) -> tuple[int, int]:
        nonlocal mask
        piece = waiting[length].pop()
        if not waiting[length]:
            mask &= ~(1 << length)
        return piece

    for doc, n in enumerate(lengths):
        whole = n - n % context
        windows += [[(doc, at, context)] for at in range(0, whole, context)]
        if n > whole:
            put(doc, whole, n - whole)
    while mask:
        longest = mask.bit_length() - 1
        size = 1 << (longest - 1).bit_length()
        window, gap = [(*take(longest), longest)], size - longest
        while gap and mask:
            fits = (mask & ((2 << gap) - 1)).bit_length() - 1
            if fits > 0:
                window.append((*take(fits), fits))
                gap -= fits
            else:  # every waiting piece is longer than the gap: cut the shortest
                shortest = (mask & -mask).bit_length() - 1
                doc, start = take(shortest)
                window.append((doc, start, gap))
                put(doc, start + gap, shortest - gap)
                gap = 0
        windows += [window] if not gap else _exact_windows(window, size - gap)
    return windows


def _exact_windows(pieces: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """The pieces of one unfilled window, cut into windows of the powers of two that sum to ``total``."""
    out = []
    pieces = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        window = []
        while room:
            doc, start, length = pieces.pop()
            part = min(length, room)
            window.append((doc, start, part))
            room -= part
            if length > part:
                pieces.append((doc, start + part, length - part))
        out.append(window)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, context: int = CONTEXT, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its window and place.

    A document is its ids followed by ``end_id``, so a null or empty text is one token long.
    ``ids_crc32`` is over little-endian unsigned 32-bit ids. ``context`` is the window's size
    and ``step_group`` numbers groups of windows of one size with about ``STEP_TOKENS`` tokens.
    Repeated rows are packed as documents of their own.
    """
    stores = TaskValue(lambda: PieceStore(spaced_encoder(tokenizer_file), True))
    packed = TaskValue(count)  # numbers the blocks of a task

    def work(block: pa.RecordBatch) -> dict:
        store = stores()
        store.trim()
        codes = [store.codes(store.split(t)) for t in block.column("text").to_pylist()]
        store.settle()
        ids = [np.append(store.join(c), end_id).astype("<u4") for c in codes]
        sizes = [len(x) for x in ids]
        windows = pack_lengths(sizes, context)
        base = (TaskContext.get().partitionId() << 40) + (next(packed()) << 24)  # a block has fewer than 2**24 windows
        groups = _step_groups([sum(p[2] for p in w) for w in windows])
        rows = [(d, s, n, i, w) for i, window in enumerate(windows) for w, (d, s, n) in _placed(window)]
        doc, start, length, window, offset = np.array(rows, np.int64).T
        return {
            "doc_id": block.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
            "ids_crc32": pa.array([zlib.crc32(ids[d][s : s + n].data) for d, s, n, _, _ in rows], pa.int64()),
            "doc_tokens": np.array(sizes, np.int64)[doc], "sequence_id": base + window, "offset": offset,
            "context": np.bincount(window, length).astype(np.int64)[window], "step_group": base + groups[window],
        }

    return map_texts(docs, work, SCHEMA)


def _placed(window: list[tuple[int, int, int]]):
    at = 0
    for piece in window:
        yield at, piece
        at += piece[2]


def _step_groups(sizes: list[int]) -> np.ndarray:
    """A group number for each window: windows of one size, dealt evenly over as few groups as hold them."""
    sizes_, out, first = np.array(sizes, np.int64), np.zeros(len(sizes), np.int64), 0
    for size in np.unique(sizes_):
        members = np.flatnonzero(sizes_ == size)
        n = max(1, round(len(members) * int(size) / STEP_TOKENS))
        out[members] = first + np.arange(len(members)) % n
        first += n
    return out
