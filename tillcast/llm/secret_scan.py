"""Credentials in texts: fixed patterns, and a character network for what they miss.

Patterns find keyed assignments, access keys and long hexadecimal strings. Every other run of six or more
key-like characters with a digit or mixed case is a candidate, which a small convolutional network
judges with the characters around it. The network learns from findings labelled by the patterns, and from invented ones, so that
tables with few secrets or none have one too. Its output is calibrated on
findings that it hasn't learned from, and its threshold keeps a wanted share of the true ones.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import map_texts, text_blocks
from tillcast.llm.samples import bounded_sample

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Kinds in the order in which equal starts are listed; "model" marks what the network adds.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Finds at least the texts in which one of the three matches.
ANY_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
#: An equals sign only ends a value; before one stands its name.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{6,}={0,2}")
#: A capital at the start alone makes a name or the first word of a sentence.
KEY_LIKE = re.compile(r"[0-9]|[a-z].*[A-Z]|.[A-Z].*[a-z]")
#: Words and numbers, joined or not: 555-0100, JavaScript, route66.
ORDINARY = re.compile(r"(?:[0-9]+|[A-Za-z]+[0-9]{0,4})(?:[+/_-]+(?:[0-9]+|[A-Za-z]+[0-9]{0,4}))*")


LEFT, VALUE, RIGHT = 24, 40, 8
WIDTH = LEFT + VALUE + RIGHT
SYMBOLS, DEPTH, KERNEL, FILTERS = 97, 8, 5, 24
SAMPLE_DOCS = 20_000
RECALL = 0.98
#: Invented secrets that every network learns from.
INVENTED = 200
#: So many findings of one text are learned from at most, dealt evenly over it.
MOST_OF_A_TEXT = 50


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all pattern matches, in order of start, then kind."""
    spans = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def other_candidates(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Key-like runs with a digit or mixed case, unless a span covers all of them."""
    out, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] <= m.start():
            reach = max(reach, spans[at][1])
            at += 1
        if m.end() > reach and KEY_LIKE.search(m[0]):
            out.append(m.span())
    return out


def ordinary_places(text: str, spans: list[tuple[int, int, str]], most: int = 2) -> list[tuple[int, int]]:
    """The longest words of a text, and its first candidates that are words and numbers and no value of a name."""
    words = heapq.nlargest(most, ((m.start(), m.end()) for m in re.finditer(r"\S{8,}", text)), key=lambda p: p[1] - p[0])
    usual = [(a, b) for a, b in other_candidates(text, spans) if ORDINARY.fullmatch(text, a, b) and not re.search(r"[:=]\s*[\"']?$", text[max(0, a - 4) : a])]
    return [(a, b) for a, b in dict.fromkeys(words + usual[: 2 * most]) if all(b <= s or e <= a for s, e, _ in spans)]


def windows(text: str, places: list[tuple[int, int]]) -> np.ndarray:
    """The characters before, in and after each place as small numbers; a long value shows its ends."""
    out = np.zeros((len(places), WIDTH), np.int8)
    for row, (a, b) in zip(out, places):
        value = text[a:b] if b - a <= VALUE else text[a : a + VALUE // 2] + text[b - VALUE // 2 : b]
        for at, part in ((LEFT - min(a, LEFT), text[max(0, a - LEFT) : a]), (LEFT, value), (LEFT + VALUE, text[b : b + RIGHT])):
            codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
            row[at : at + len(part)] = np.where((codes >= 32) & (codes < 127), codes - 30, 1)
    return out


@dataclass
class SecretNet:
    """Embedded characters, one convolution, the largest response of each filter, one output."""

    embed: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0
    #: Shares of the held-out findings: of the true ones those found, and of those found the true ones.
    recall: float = 0.0
    precision: float = 0.0

    @staticmethod
    def fresh(rng: np.random.Generator) -> SecretNet:
        return SecretNet(rng.normal(0, 0.3, (SYMBOLS, DEPTH)), rng.normal(0, 0.2, (KERNEL * DEPTH, FILTERS)), np.zeros(FILTERS), np.r_[rng.normal(0, 0.3, FILTERS), 0])

    def _forward(self, x: np.ndarray):
        e = self.embed[x]
        patches = np.lib.stride_tricks.sliding_window_view(e, KERNEL, 1).swapaxes(2, 3).reshape(len(x), WIDTH - KERNEL + 1, -1)
        response = patches @ self.kernel + self.bias
        at = response.argmax(1)
        top = np.maximum(np.take_along_axis(response, at[:, None], 1)[:, 0], 0)
        return patches, at, top, top @ self.out[:-1] + self.out[-1]

    def step(self, x: np.ndarray, y: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the logistic loss."""
        patches, at, top, raw = self._forward(x)
        error = (1 / (1 + np.exp(-raw)) - y) / len(x)
        back = error[:, None] * self.out[:-1] * (top > 0)
        chosen = patches[np.arange(len(x))[:, None], at]
        patch_error = back[:, :, None] * self.kernel.T
        self.out -= rate * np.r_[top.T @ error, error.sum()]
        self.kernel -= rate * np.einsum("nf,nfk->kf", back, chosen)
        self.bias -= rate * back.sum(0)
        symbols = x[np.arange(len(x))[:, None, None], at[:, :, None] + np.arange(KERNEL)]
        np.subtract.at(self.embed, symbols, rate * patch_error.reshape(*symbols.shape, DEPTH))

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([*(self._forward(x[i : i + 1024])[3] for i in range(0, len(x), 1024)), []])

    def probability(self, x: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.raw(x) + b, -50, 50)))


def vary(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
    """Change half of the values in place, so that the network knows more than the patterns do.

    A secret gets random letters and digits, with or without capitals, and any length from 6. A plain word gets a number,
    after a dash or not, or capitals, as names of files, versions and products have. Half of the examples get the
    characters around the value from others, since an unknown key may stand in plain text.
    """
    letters = np.array([ord(c) - 30 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"], np.int8)
    moved, around = np.flatnonzero(rng.random(len(x)) < 0.5), [*range(LEFT), *range(LEFT + VALUE, WIDTH)]
    x[np.ix_(moved, around)] = x[np.ix_(rng.permutation(moved), around)]
    value = x[:, LEFT : LEFT + VALUE]
    for row, secret in zip(value, y):
        size = np.count_nonzero(row)
        if rng.random() < 0.5 and size >= 8:
            if secret:
                size = rng.integers(6, size + 1)
                row[size:] = 0
                row[:size] = rng.choice(letters[rng.choice([0, 26]) :], size)
                row[rng.integers(size)] = rng.choice(letters[52:])
                continue
            at, kind = rng.integers(4, size - 3), rng.integers(3)
            if kind == 2:
                row[[0, at]] = rng.choice(letters[:26], 2)
                continue
            row[at:] = 0
            row[at : at + kind] = ord("-") - 30
            number = rng.choice(letters[52:], min(rng.integers(1, 5), VALUE - at - kind))
            row[at + kind : at + kind + len(number)] = number


def train_net(x: np.ndarray, y: np.ndarray, recall: float = RECALL, steps: int = 5000, seed: int = 7) -> SecretNet:
    """Fit on three quarters of the findings; calibrate and set the threshold on the others, varied alike."""
    rng = np.random.default_rng(seed)
    net, mixed = SecretNet.fresh(rng), [rng.permutation(np.flatnonzero(y == k)) for k in (0, 1)]
    held, groups = np.concatenate([g[: len(g) // 4] for g in mixed]), [g[len(g) // 4 :] for g in mixed]
    for t in range(steps):
        pick = np.concatenate([rng.choice(g, 32) for g in groups])
        batch = x[pick]
        vary(batch, y[pick], rng)
        net.step(batch, y[pick], 0.3 * (1 - t / steps) + 0.02)
    unseen, truth, (a, b) = x[held].copy(), y[held], net.scale
    vary(unseen, truth, rng)
    raw = net.raw(unseen)
    for _ in range(200):  # the scale and offset that fit the held-out labels best
        miss = 1 / (1 + np.exp(-np.clip(a * raw + b, -50, 50))) - truth
        a, b = a - 0.05 * (miss * raw).mean(), b - 0.05 * miss.mean()
    net.scale = (float(a), float(b))
    sure = net.probability(unseen)
    net.threshold = min(float(np.sort(sure[truth == 1])[int((1 - recall) * truth.sum())]), 0.9)
    found = truth[sure >= net.threshold]
    net.recall, net.precision = float(found.sum() / truth.sum()), float(found.mean())
    return net


def with_invented(x: np.ndarray, y: np.ndarray, secrets: int = INVENTED, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Findings and their labels, with some made-up words, and random keys in the places of words; half of the keys have a name before."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["b", "d", "f", "gr", "h", "l", "m", "n", "pl", "r", "st", "th", "v"]) + rng.choice(["a", "e", "i", "o", "u", "er", "on", "in"]) for _ in range(rng.randint(2, 5)))
    text = " ".join(word() for _ in range(secrets))
    x = np.concatenate([x, windows(text, [m.span() for m in re.finditer(r"\w{8,}", text)])])
    y = np.r_[y, np.zeros(len(x) - len(y))]
    codes = lambda part: np.frombuffer(part.encode(), np.uint8) - 30
    planted = x[rng.choices(np.flatnonzero(y == 0), k=secrets)]
    for row in planted:
        key = codes("".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(8, VALUE))))
        row[LEFT : LEFT + VALUE] = 0
        row[LEFT : LEFT + len(key)] = key
        if rng.random() < 0.5:
            name = codes(" " + rng.choice(KEYWORDS) + rng.choice(["=", ": ", " = ", '="']))
            row[LEFT - len(name) : LEFT] = name
    return np.concatenate([x, planted]), np.r_[y, np.ones(secrets)]


def _some(places: list, most: int = MOST_OF_A_TEXT) -> list:
    return places[:: -(-len(places) // most) or 1]


def fit_secret_net(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> SecretNet:
    """A network from the findings in about ``sample_docs`` documents with a pattern match and as many without one.

    The patterns' values are the true findings. Their counterparts are the longest plain words and
    numbers of the texts. Invented findings always join them, so ``docs`` may hold few or none.
    """

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows, labels = [], []
            for text in block.column("text").to_pylist():
                spans = pattern_spans(text)
                values = [(e - len(re.search(r"[A-Za-z0-9+/_.=-]+$", text[s:e])[0]), e) for s, e, _ in _some(spans)]
                words = ordinary_places(text, spans)
                rows.append(windows(text, values + words))
                labels += [1] * len(values) + [0] * len(words)
            x = np.concatenate(rows)
            yield pa.RecordBatch.from_pydict({"x": pa.array([r.tobytes() for r in x], pa.binary()), "y": pa.array(labels, pa.int32())})

    texts = docs.where("text is not null").select("doc_id", "text", F.regexp_like("text", F.lit(ANY_PATTERN)).alias("matches"))
    sample = bounded_sample(texts, "doc_id", sample_docs, "matches").select("text")
    found = sample.mapInArrow(findings, "x binary, y int").toArrow()
    x = np.frombuffer(b"".join(found.column("x").to_pylist()), np.int8).reshape(-1, WIDTH)
    y = found.column("y").to_numpy().astype(float)
    order = np.lexsort(x.T)  # tasks end in any order
    return train_net(*with_invented(x[order], y[order]))


def find_secrets(texts: list[str], net: SecretNet | None) -> list[list[tuple[int, int, str]]]:
    """Spans of each text: the patterns' own, and the candidates that the network takes for secrets."""
    spans = [pattern_spans(t) for t in texts]
    others = [other_candidates(t, s) for t, s in zip(texts, spans)] if net else []
    x = [windows(t, o) for t, o in zip(texts, others) if o]
    if x:
        sure = iter(net.probability(np.concatenate(x)) >= net.threshold)
        for s, o in zip(spans, others):
            s += [(a, b, "model") for a, b in o if next(sure)]
            s.sort(key=lambda p: (p[0], KINDS.index(p[2])))
    return spans


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def scan_secrets(docs: DataFrame, net: SecretNet | None) -> DataFrame:
    """Counts and places of the secrets of each row of ``docs``.

    ``n_assign, n_access, n_hex``: pattern matches; ``base_sha256``: digest of their list;
    ``spans``: all spans as ``kind:start:end`` in code points, the network's as ``model``. A null or empty text has none. Without a network
    only the patterns count.
    """

    def work(block: pa.RecordBatch) -> dict:
        found = find_secrets(block.column("text").to_pylist(), net)
        base = [[s for s in spans if s[2] != "model"] for spans in found]
        counts = {f"n_{k}": pa.array([sum(s[2] == k for s in spans) for spans in base], pa.int64()) for k in KINDS[:3]}
        return {"doc_id": block.column("doc_id"), **counts, "base_sha256": [hashlib.sha256(_listed(s).encode()).hexdigest() for s in base], "spans": list(map(_listed, found))}

    return map_texts(docs, work, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, net: SecretNet | None, mark: str = "<secret>") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping spans give one mark."""

    def redact(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
        if not spans:
            return text
        out, at = [], 0
        for a, b, _ in spans:
            if a >= at:
                out += [text[at:a], mark]
            at = max(at, b)
        return "".join([*out, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text").to_pylist()
            found = find_secrets([t or "" for t in texts], net)
            clean = pa.array(list(map(redact, texts, found)), block.schema.field("text").type)
            yield block.set_column(block.schema.get_field_index("text"), "text", clean)

    return docs.mapInArrow(run, docs.schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of each document, by a network that learns from the same documents."""
    return scan_secrets(docs, fit_secret_net(docs))
