"""Token ids of texts from a store of the pieces already encoded.

The supported pre-tokenizers always start a new word where a single space
stands between two visible characters, so a text encodes to the ids of its
space-separated pieces in order. Natural text repeats its pieces, and each
distinct one is encoded once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np

from tillcast.llm.splicing import Placed

MAX_PIECES = 500_000
JOINED_PIECES = 4_000
#: Where white space is longer than one space, a new word starts before the whole run.
RUN_START = re.compile(r"(?<=\S)(?=\s)")
#: Before a piece that stands for itself, where others stand for themselves after a space.
EXACT = "\0"


class Encoded(NamedTuple):
    """Ids of many pieces, and where those of each piece begin and how many there are."""

    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(rows: list) -> Encoded:
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        return Encoded(np.fromiter(chain.from_iterable(rows), np.uint32, sizes.sum()), np.cumsum(sizes) - sizes, sizes)


class PieceStore(dict):
    """Codes of pieces, with the ids of each piece in one flat array.

    With ``spaced`` a piece includes the space before it, as byte-level vocabularies need.
    """

    def __init__(self, encode: Callable[[list[str]], Encoded], spaced: bool = False):
        super().__init__()
        self.encode, self.spaced = encode, spaced
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.known = Encoded.of([])

    def __missing__(self, piece: str) -> int:
        code = self[piece] = len(self)
        self.fresh.append(piece)
        return code

    def split(self, text: str) -> list[str]:
        parts = text.split(" ")
        if not self.spaced:
            return parts
        if "" in parts or text[-1] == "\n" or "\n " in text or " \n" in text or not text.replace("\n", "").isprintable():
            return [EXACT + p for p in RUN_START.split(text) if p]
        parts[0] = EXACT + parts[0]
        return parts

    def codes(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))

    def settle(self) -> None:
        """Encode the pieces met since the last call."""
        if self.fresh:
            old, new = self.known, self.encode(self.fresh)
            self.known = Encoded(np.concatenate([old.ids, new.ids]), np.concatenate([old.starts, new.starts + len(old.ids)]), np.concatenate([old.sizes, new.sizes]))
            self.fresh = []

    def sizes(self, codes: np.ndarray) -> np.ndarray:
        return self.known.sizes[codes]

    def join(self, codes: np.ndarray) -> np.ndarray:
        """The ids of the pieces, one after the other."""
        sizes = self.known.sizes[codes]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.known.ids[np.arange(total) + np.repeat(self.known.starts[codes] - ends + sizes, sizes)]

    def trim(self) -> None:
        """Start anew once the store has grown large, so that a task's memory stays bounded."""
        if len(self) > MAX_PIECES:
            self.reset()


def _tokenizer(path: str, plain: bool = False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@cache
def library_encoder(path: str, plain: bool = False) -> Callable[[list[str]], Encoded]:
    """Ids as the ``tokenizers`` library gives them, without padding, truncation or added tokens.

    With ``plain`` the strings of special tokens are text like any other.
    """
    tokenizer = _tokenizer(path, plain)
    return lambda pieces: Encoded.of([e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)])


@cache
def offset_encoder(path: str) -> Callable[[str], Placed]:
    """The same ids for one text, with the characters at which each token starts and ends."""
    tokenizer = _tokenizer(path)

    def encode(text: str) -> Placed:
        found = tokenizer.encode(text, add_special_tokens=False)
        return Placed(np.array(found.ids, np.int64), *np.array(found.offsets, np.int64).reshape(-1, 2).T)

    return encode


@cache
def spaced_encoder(path: str, plain: bool = False) -> Callable[[list[str]], Encoded]:
    """The same for byte-level vocabularies, with thousands of pieces in each call.

    The pieces of a call are joined by spaces. Each token stands for as many bytes as it has letters, which tells
    where the ids of each piece end.
    """
    tokenizer, single = _tokenizer(path, plain), library_encoder(path, plain)
    width = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        width[i] = len(token)

    def encode(pieces: list[str]) -> Encoded:
        exact = np.fromiter((p[0] == EXACT for p in pieces), bool, len(pieces))
        found = single([pieces[i][1:] for i in np.flatnonzero(exact)])
        ids, used = [found.ids], len(found.ids)
        starts, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        starts[exact], sizes[exact] = found.starts, found.sizes
        others = np.flatnonzero(~exact)
        for at in range(0, len(others), JOINED_PIECES):
            part = others[at : at + JOINED_PIECES]
            text = " " + " ".join([pieces[i] for i in part])
            row = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            spaces = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32)
            first = np.searchsorted(np.cumsum(width[row]), spaces, "right")
            starts[part], sizes[part] = used + first, np.diff(np.r_[first, len(row)])
            ids.append(row)
            used += len(row)
        return Encoded(np.concatenate(ids), starts, sizes)

    return encode
