"""Byte-pair tokens of texts too long to encode at once, from overlapping chunks.

A list of byte-pair tokens is the encoding of a text exactly if each two neighbours are the encoding of
theirs. So two encodings that share a token at the same place can be joined there: all neighbours up to it are those of
the left one, all from it on those of the right one.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Placed(NamedTuple):
    """Tokens and where each starts and ends in the whole text."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _shared_token(left: Placed, right: Placed, first: int) -> tuple[int, int] | None:
    """Where both hold the same token, from ``first`` on in the left one; parts of one character don't count."""
    places = {key: i for i, key in enumerate(zip(*(x[first:].tolist() for x in left)), first)}
    for j, key in enumerate(zip(*(x[: len(places) + 1].tolist() for x in right))):
        i = places.get(key)
        if i is not None and all((k == 0 or t.ends[k - 1] <= key[1]) and (k + 1 == len(t.ids) or t.starts[k + 1] >= key[2]) for t, k in ((left, i), (right, j))):
            return i, j
    return None


def spliced_ids(size: int, encode: Callable[[int, int], Placed], chunk: int, overlap: int) -> np.ndarray:
    """The ids of a text of ``size`` characters or bytes; ``encode(a, b)`` gives the tokens of a part of it.

    Each chunk starts with a token of the one before, about ``overlap`` from that one's end. If they
    share no token, chunks and overlaps double, until they agree or one chunk holds the text. Strings that are tokens
    of their own must be no longer than ``overlap``.
    """
    end, after = min(size, chunk + overlap), 0
    left, out = encode(0, end), []
    while end < size:
        first = int(np.searchsorted(left.starts, end - overlap, "right")) - 1
        found = None
        if first > after:
            begin = int(left.starts[first])
            end = min(size, begin + chunk + overlap)
            right = encode(begin, end)
            found = _shared_token(left, right, first)
        if found is None:
            return spliced_ids(size, encode, 2 * chunk, 2 * overlap)
        out.append(left.ids[after : found[0]])
        left, after = right, found[1]
    return np.concatenate([*out, left.ids[after:]])
