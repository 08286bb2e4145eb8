"""Corpus-wide totals of keys that blocks of texts hold, without a row for each key.

A block sends its distinct keys, sorted, as one packed row to each part of the key space. A part adds up the
counts of all blocks and answers each with the totals in the order in which it asked, so keys never travel back.
The number of parts follows the size of the corpus; a key stands once per block, so no part grows with a frequent key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
PART_BYTES = 16 << 20


def cut_sizes(docs: DataFrame, text: str = "text") -> tuple[int, int]:
    """How many blocks and parts the texts of ``docs`` need, so that either fits a task."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + size // BLOCK_BYTES, max(docs.sparkSession.sparkContext.defaultParallelism, 1 + size // PART_BYTES)


def pack(values: np.ndarray) -> bytes:
    """Numbers from 0 on in the fewest whole bytes that hold them all.

    The lowest bytes of all numbers come first. Most numbers are small, so the higher ones are zeros that shuffles compress away.
    """
    top = int(values.max()) if len(values) else 0
    narrow = values.astype(np.min_scalar_type(top))
    return narrow.view(np.uint8).reshape(len(values), narrow.itemsize).T.tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint8)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, n).T).view(f"u{len(data) // n}").ravel()


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each part that occurs, in rising order."""
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))
