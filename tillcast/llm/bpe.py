"""Byte-pair encoding and decoding in numpy.

The words of a block lie in one flat array of symbols. Each round looks up every
adjacent pair by binary search in the sorted pair keys of the vocabulary, takes the pair of lowest
rank in each word, and merges it wherever it stands in that word. Words without a known
pair are done and leave the array. Long words take their merges from a queue instead.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from functools import cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillcast.llm.batches import TaskValue, map_texts
from tillcast.llm.pieces import Encoded, PieceStore
from tillcast.llm.splicing import Placed, spliced_ids

#: How the vocabulary splits normalised text into words; white space between them is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACES = regex.compile(r"\p{White_Space}+")
WORD_END = "</w>"
NO_RANK = np.iinfo(np.int64).max
LONG_WORD = 1024
CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 256


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if visible, else one from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordBpe:
    """A vocabulary whose merges end words with ``</w>``, read from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.widths = np.array([len(t.removesuffix(WORD_END)) for t in self.tokens], np.int64)
        letters = byte_letters()
        self.inner = np.array([vocab.get(c, -1) for c in letters], np.int64)
        self.final = np.array([vocab.get(c + WORD_END, -1) for c in letters], np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in spec["model"]["merges"]], np.int64)
        merged = np.array([vocab[a + b] for a, b in spec["model"]["merges"]], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged
        self.rank_of = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(spec["model"]["merges"])}

    def words(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        text = SPACES.sub(" ", unicodedata.normalize("NFC", text))
        return WORDS.findall(text.replace("Σ", "σ").lower())

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word. Long words, which would need many rounds, are merged one by one, in overlapping chunks."""
        raw = [w.encode() for w in words]
        out = self._merge_rounds([w if len(w) <= LONG_WORD else b"" for w in raw])
        for i, word in enumerate(raw):
            if len(word) > LONG_WORD:
                out[i] = spliced_ids(len(word), partial(self._placed, word), CHUNK_BYTES, OVERLAP_BYTES)
        return out

    def _placed(self, word: bytes, a: int, b: int) -> Placed:
        """The tokens of a part of a word."""
        ids = self._merge_queue(word[a:b], b == len(word))
        after = a + np.cumsum(self.widths[ids])
        return Placed(ids, after - self.widths[ids], after)

    def _merge_queue(self, part: bytes, ends: bool) -> np.ndarray:
        """Ids of one part of a word: after each merge only the two new pairs are looked up, and the lowest of all comes next."""
        data = np.frombuffer(part, np.uint8)
        symbols = self.inner[data]
        if ends:
            symbols[-1] = self.final[data[-1]]
        rank, n = self._pair_ranks(symbols, np.zeros(len(symbols), np.int8)), len(symbols)
        queue = [(rank[i].item(), i) for i in np.flatnonzero(rank != NO_RANK).tolist()]
        heapify(queue)
        ids, before, after = symbols.tolist(), [*range(-1, n - 1)], [*range(1, n + 1)]
        while queue:
            lowest, i = heappop(queue)
            j = after[i]
            if j == n or ids[i] < 0 or self.rank_of.get((ids[i], ids[j])) != lowest:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = self.merged[lowest].item(), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (new := self.rank_of.get((ids[a], ids[b]))) is not None:
                    heappush(queue, (new, a))
        return np.array([x for x in ids if x >= 0], np.int64)

    def _merge_rounds(self, raw: list[bytes]) -> list[np.ndarray]:
        """Ids of many words, one pair of each in every round."""
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, word = self.inner[data], np.repeat(np.arange(len(raw)), sizes)
        last = np.cumsum(sizes)[sizes > 0] - 1
        symbols[last] = self.final[data[last]]
        symbols, word = symbols[symbols >= 0], word[symbols >= 0]
        done_symbols, done_words = [], []
        while len(symbols):
            rank = self._pair_ranks(symbols, word)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, first)
            counts = np.diff(np.r_[first, len(word)])
            lowest = np.repeat(lowest, counts)
            over = lowest == NO_RANK
            done_symbols.append(symbols[over])
            done_words.append(word[over])
            hit = (rank == lowest) & ~over
            # of a run of overlapping hits (a a a), each second one stands, from the left
            at = np.flatnonzero(hit)
            fresh = np.r_[True, np.diff(at) > 1][: len(at)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = ~over
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols = np.concatenate([*done_symbols, np.zeros(0, np.int64)])
        word = np.concatenate([*done_words, np.zeros(0, np.int64)])
        symbols = symbols[np.argsort(word, kind="stable")]
        return np.split(symbols, np.cumsum(np.bincount(word, minlength=len(raw)))[:-1]) if raw else []

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Merge rank of the pair that starts at each symbol; none at the end of a word."""
        rank = np.full(len(symbols), NO_RANK)
        if len(symbols) > 1:
            pairs = symbols[:-1] * self.size + symbols[1:]
            near = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[near] == pairs) & (word[1:] == word[:-1])
            rank[:-1][known] = self.ranks[near[known]]
        return rank

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; special strings inside texts give their own id."""
        parts: list[list[str | int]] = []
        for text in texts:
            if not self.special_at or not self.special_at.search(text):
                parts.append(self.words(text))
                continue
            row: list[str | int] = []
            for part in self.special_at.split(text):
                row += [self.special[part]] if part in self.special else self.words(part)
            parts.append(row)
        known = {w: i for i, w in enumerate(dict.fromkeys(w for row in parts for w in row if isinstance(w, str)))}
        ids = self.encode_words(list(known))
        none = np.zeros(0, np.int64)
        found = [[ids[known[w]] if isinstance(w, str) else np.array([w]) for w in row] for row in parts]
        return [row[0] if len(row) == 1 else np.concatenate(row) if row else none for row in found]


@cache
def vocabulary(path: str) -> WordBpe:
    return WordBpe(path)


def bpe_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The ids are hashed as little-endian unsigned 32-bit integers. The vocabulary has no
    decoder, so the decoded text is its tokens joined by single spaces. A null text counts as empty and
    gives no tokens. Each row of ``docs`` gives one row.
    """
    stores = TaskValue(lambda: PieceStore(lambda pieces: Encoded.of(vocabulary(tokenizer_file).encode(pieces))))

    def work(block: pa.RecordBatch) -> dict:
        store, tokens = stores(), vocabulary(tokenizer_file).tokens
        store.trim()
        codes = [store.codes(store.split(t)) for t in block.column("text").to_pylist()]
        store.settle()
        counts, ids, decoded = [], [], []
        for row in map(store.join, codes):
            counts.append(len(row))
            ids.append(hashlib.sha256(row.astype("<u4").tobytes()).hexdigest())
            decoded.append(hashlib.sha256(" ".join(map(tokens.__getitem__, row.tolist())).encode()).hexdigest())
        return {"doc_id": block.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()), "ids_sha256": ids, "decoded_sha256": decoded}

    return map_texts(docs, work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
