"""Arrow batches of texts, cut so that a Python worker's memory stays bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


class TaskValue:
    """A value that every task makes for itself when it first asks, and that goes with the task."""

    def __init__(self, make: Callable):
        self.make, self.made = make, []

    def __call__(self):
        if not self.made:
            self.made.append(self.make())
        return self.made[0]


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], dict | None], schema: str) -> DataFrame:
    """One pass over ``doc_id`` and ``text``; ``work`` turns a block into columns of ``schema``.

    A null text arrives as an empty one. Only the two columns are read, so other
    columns of ``docs`` may have any name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            columns = work(block)
            if columns is not None:
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
