"""Languages of texts, and of the stretches of mixed-language texts.

Each word gets a score per language from its byte n-grams. The script of its letters first
narrows the languages to those that use it. The Viterbi algorithm then labels
the words, with a penalty for each change of language, so that a stretch is only set apart if
its words speak clearly for it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import TaskValue, map_texts
from tillcast.llm.samples import bounded_sample

SAMPLE_PER_LANGUAGE = 1500
BUCKETS = 1 << 16
SIZES = (1, 2, 3, 4)
SWITCH = 12.0
#: What a word costs a language that doesn't use its script.
FOREIGN = -20.0
#: N-grams of a word overlap, so each counts for less than independent evidence would.
DAMP = 0.5
MAX_WORDS = 500_000

#: First code points of ranges and their scripts; letters outside the named scripts count as "other".
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, "other"), (0x20000, "han"),
]
SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_NAMES = sorted({n for _, n in SCRIPTS})
SCRIPT_OF_RANGE = np.array([SCRIPT_NAMES.index(n) for _, n in SCRIPTS])


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of letters of each word, and the script of its first letter."""
    counts = np.fromiter((len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words), np.int64, len(words))
    first = np.fromiter((ord(w[0]) if w[0].isalpha() else next((ord(c) for c in w if c.isalpha()), 0) for w in words), np.int64, len(words))
    return counts, SCRIPT_OF_RANGE[np.searchsorted(SCRIPT_STARTS, first, "right") - 1]


def _ngrams(words: list[str]):
    """For each n-gram size, buckets of all n-grams and the words they belong to."""
    raw = [b" " + w.encode() + b" " for w in (w.lower().strip(".,;:!?\"'()") for w in words)]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    data = np.frombuffer(b"".join(raw), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(raw)), sizes)
    value = np.zeros(len(data), np.uint64)
    for n in range(1, max(SIZES) + 1):
        value = value[: len(data) - n + 1] * np.uint64(257) + data[n - 1 :] + np.uint64(1)
        if n in SIZES:
            inside = word[: len(value)] == word[n - 1 :]
            mixed = value * np.uint64(0x9E3779B97F4A7C15)
            yield (mixed >> np.uint64(48)).astype(np.int64)[inside], word[: len(value)][inside]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    scripts: np.ndarray  # scripts x languages: whether the language uses it

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Score of each word in each language, and its number of letters."""
        letters, script = _letters(words)
        scores = np.zeros((len(words), len(self.languages)))
        for bucket, word in _ngrams(words):
            for k in range(len(self.languages)):
                scores[:, k] += np.bincount(word, self.weights[bucket, k], len(words))
        used = self.scripts[script]
        scores = np.where(used | ~used.any(1, keepdims=True), scores * DAMP, FOREIGN)
        scores[letters == 0] = 0
        return scores, letters


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each language.

    Rows with a null text or language don't count.
    """
    rows = bounded_sample(docs.where("text is not null and lang is not null").select("doc_id", "text", "lang"), "doc_id", per_language, "lang")
    texts: dict[str, list[str]] = {}
    for lang, text in rows.select("lang", "text").toLocalIterator():
        texts.setdefault(lang, []).append(text)
    languages = sorted(texts)
    counts = np.zeros((BUCKETS, len(languages)))
    scripts = np.zeros((len(SCRIPT_NAMES), len(languages)))
    for k, lang in enumerate(languages):
        words = " ".join(texts[lang]).split()
        for at in range(0, len(words), 200_000):
            part = words[at : at + 200_000]
            for bucket, _ in _ngrams(part):
                counts[:, k] += np.bincount(bucket, minlength=BUCKETS)
            letters, script = _letters(part)
            scripts[:, k] += np.bincount(script[letters > 0], minlength=len(SCRIPT_NAMES))
    share = (counts + 0.5) / (counts.sum(0) + 0.5 * BUCKETS)
    weights = np.log(share)
    weights -= weights.mean(1, keepdims=True) if languages else 0
    return LanguageModel(languages, weights.astype(np.float32), scripts > 0.005 * scripts.sum(0))


def best_labels(scores: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """Language of each word of several texts, whose words lie one after the other in ``scores``.

    All texts advance one word at a time together, longest first.
    """
    order = np.argsort(-sizes, kind="stable")
    starts = (np.cumsum(sizes) - sizes)[order]
    steps = int(sizes.max(initial=0))
    alive = np.searchsorted(-sizes[order], -np.arange(steps), "left")
    value = np.zeros((len(sizes), scores.shape[1]))
    came = np.zeros(scores.shape, np.int16)
    same = np.arange(scores.shape[1])
    for t in range(steps):
        k = alive[t]
        stay, at = value[:k], starts[:k] + t
        jump = stay.max(1, keepdims=True) - switch
        came[at] = np.where(jump > stay, stay.argmax(1)[:, None], same)
        value[:k] = np.maximum(stay, jump) + scores[at]
    state, labels = value.argmax(1), np.zeros(len(scores), np.int64)
    for t in range(steps - 1, -1, -1):
        at = starts[: alive[t]] + t
        labels[at] = state[: alive[t]]
        state[: alive[t]] = came[at, state[: alive[t]]]
    return labels


def _is_one_span(scores: np.ndarray, best: int, switch: float) -> bool:
    """Whether no stretch favours another language by half the penalty, so that no change can pay."""
    ahead = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, best : best + 1]]), 0)
    return bool((ahead - np.minimum.accumulate(ahead, 0)).max() <= switch / 2)


class _WordScores(dict):
    """Scores of the words that this task has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.scores = np.zeros((0, len(self.model.languages)))
        self.letters = np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.fresh.append(word)
        return code

    def codes(self, texts: list[str]) -> list[np.ndarray]:
        if len(self) > MAX_WORDS:
            self.reset()
        out = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in map(str.split, texts)]
        if self.fresh:
            scores, letters = self.model.score(self.fresh)
            self.scores, self.letters, self.fresh = np.vstack([self.scores, scores]), np.concatenate([self.letters, letters]), []
        return out


def identify_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of each row of ``docs``; only its text is looked at.

    ``spans`` are stretches ``lang, start, end`` in code points that cover the text. ``lang_pred`` is
    the language with the most letters; ``score`` is its share of the letters in a mixed text, else
    the model's certainty.
    A text that is null or has no letter, and every text if nothing was learned, gives ``und``, 0 and no spans.
    """
    words = TaskValue(lambda: _WordScores(model))

    def work(block: pa.RecordBatch) -> dict:
        known, texts = words(), block.column("text").to_pylist()
        rows = known.codes(texts)
        labels: list[np.ndarray | int | None] = []
        mixed = []
        sums = []
        for i, row in enumerate(rows):
            scores = known.scores[row]
            total = scores.sum(0)
            sums.append(total)
            best = int(total.argmax()) if len(total) and known.letters[row].any() else None
            labels.append(best)
            if best is not None and not _is_one_span(scores, best, switch):
                mixed.append(i)
        if mixed:
            sizes = np.array([len(rows[i]) for i in mixed])
            found = best_labels(known.scores[np.concatenate([rows[i] for i in mixed])], sizes, switch)
            for i, part in zip(mixed, np.split(found, np.cumsum(sizes)[:-1])):
                labels[i] = part
        out: dict[str, list] = {"lang_pred": [], "score": [], "spans": []}
        for text, row, label, total in zip(texts, rows, labels, sums):
            if label is None:
                best, share, spans = None, 0.0, []
            elif isinstance(label, int):
                best, spans = label, [{"lang": model.languages[label], "start": 0, "end": len(text)}]
                share = 1 / float(np.exp(total - total[best]).sum())
            else:
                letters = np.bincount(label, known.letters[row], len(model.languages))
                best, share = int(letters.argmax()), float(letters.max() / letters.sum())
                spans = _spans(text, label, model.languages)
            out["lang_pred"].append("und" if best is None else model.languages[best])
            out["score"].append(share)
            out["spans"].append(spans)
        return {"doc_id": block.column("doc_id"), "lang_pred": out["lang_pred"], "score": pa.array(out["score"], pa.float64()),
                "spans": pa.array(out["spans"], SPANS)}

    return map_texts(docs, work, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>")


SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _spans(text: str, labels: np.ndarray, languages: list[str]) -> list[dict]:
    changes = np.flatnonzero(np.diff(labels)) + 1
    starts = [m.start() for m in re.finditer(r"\S+", text)] if len(changes) else []
    # str.split and \S agree on white space, so the words are the same
    cuts = [0, *(starts[c] for c in changes), len(text)]
    return [{"lang": languages[labels[c]], "start": a, "end": b} for c, a, b in zip([0, *changes], cuts, cuts[1:])]


def is_held_out() -> Column:
    """A fixed quarter of the document ids, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_report(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` by a model that learns from the rows not held out."""
    model = fit_languages(docs.where(~F.coalesce(is_held_out(), F.lit(False))))
    found = identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
