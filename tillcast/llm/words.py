"""Hashes of the words of many texts at once, straight from their UTF-8 bytes."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 20
BASE = 0x2545F4914F6CDD1D
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; no two numbers become equal."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each word starts and ends in them, and the words of each text.

    Words are what stands between spaces, tabs and line ends.
    """
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    visible = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a text's first byte can't continue a word
    starts = np.flatnonzero(visible & (first[:-1] | np.r_[True, ~visible[:-1]]))
    ends = np.flatnonzero(visible & (first[1:] | np.r_[~visible[1:], True])) + 1
    return data, starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from running sums over its bytes."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        lo = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, lo + PART_BYTES, "right")))
        hi = ends[upto - 1]
        power, inverse = _powers(max(PART_BYTES, 1 << int(hi - lo - 1).bit_length()))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((data[lo:hi].astype(np.uint64) + np.uint64(1)) * power[: hi - lo], out=sums[1:])
        a, b = starts[at:upto] - lo, ends[at:upto] - lo
        out[at:upto] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        at = upto
    return out


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words; windows may reach over the end of a text."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k : k + n]
    return mix(out)
