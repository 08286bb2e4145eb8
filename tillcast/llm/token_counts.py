"""Exact token counts of whole texts, with huge texts encoded in overlapping chunks.

The tokenizer gives the tokens of each chunk with their offsets. Where two chunks hold the same token at the same
place, their tokens are joined (see ``splicing``). If they share none, the overlap widens.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.llm.batches import TaskValue, map_texts
from tillcast.llm.pieces import PieceStore, library_encoder, offset_encoder
from tillcast.llm.splicing import Placed, spliced_ids

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
TOKEN_LIMIT = 2048


def count_in_chunks(encode: Callable[[str], Placed], text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, from overlapping chunks; ``encode`` gives a text's tokens with their offsets."""

    def part(a: int, b: int) -> Placed:
        ids, starts, ends = encode(text[a:b])
        return Placed(ids, starts + a, ends + a)

    return len(spliced_ids(len(text), part, chunk, overlap))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_file`` is a vocabulary of the ``tokenizers`` library whose pre-tokenizer drops
    white space. Counts equal the library's, without added special tokens. A null or empty text has none.
    Rows are independent: repeated rows and repeated ids each give their own row.
    """
    stores = TaskValue(lambda: PieceStore(library_encoder(tokenizer_file)))

    def work(block: pa.RecordBatch) -> dict:
        store = stores()
        store.trim()
        texts = block.column("text").to_pylist()
        codes = [store.codes(store.split(t)) if len(t) <= CHUNK_CHARS else None for t in texts]
        store.settle()
        counts = np.array([count_in_chunks(offset_encoder(tokenizer_file), t) if c is None else store.sizes(c).sum()
                           for t, c in zip(texts, codes)], np.int64)
        return {"doc_id": block.column("doc_id"), "n_bytes": pc.binary_length(block.column("text")).cast(pa.int64()),
                "n_tokens": counts, "over_limit": counts > limit}

    return map_texts(docs, work, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
