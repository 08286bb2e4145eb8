"""Log-probabilities of texts under an n-gram model of the whole corpus, read off a weighted backoff automaton.

Every n-gram seen in training is counted, over all texts. A context that was seen is a state. An arc leads on for
each token seen after it, weighted with the smoothed probability; a failure arc leads to the state of the shorter
context, weighted with what the longer one leaves to unseen tokens. A text is scored in one traversal from left to
right that carries the state and adds up the weights.

No machine holds the whole model. Texts are dealt into blocks, each block asks for the totals of the n-grams it
holds (see ``exchange``) and builds the part of the automaton that its texts can reach. As a state depends on the last
few tokens only, long texts are traversed in segments side by side, each of which first reads the tokens before it.

Smoothing: p(w | h) = (c(h w) + m p(w | h')) / (c(h) + m), with h' the context without its first token and m a strength per
order; single tokens have (c + 0.5) / (N + 0.5 (V + 1)).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import text_blocks
from tillcast.llm.exchange import by_part, cut_sizes, pack, unpack
from tillcast.llm.words import BASE, hash_words, mix, word_places

#: How strongly the shorter context counts, for the second, third ... token of an n-gram. Each one more lengthens the n-grams.
STRENGTHS = (300.0, 5.0)
SEGMENT = 64
END = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a longer n-gram's hash that are sent besides its part: a false match then changes one arc in 100,000 at most.
SENT_BITS = 40


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash per token of all texts, A-Z in lower case, and each text's number of tokens with its end."""
    data, starts, ends, sizes = word_places(texts)
    data = data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    return np.insert(hash_words(data, starts, ends), np.cumsum(sizes), END), sizes + 1


@dataclass
class Grams:
    """The distinct n-grams of one length in a block: ``first`` place where each ends, and which one ends at each place (or -1)."""

    keys: np.ndarray
    first: np.ndarray
    at: np.ndarray

    def parts(self, parts: int) -> Iterator[tuple[int, np.ndarray]]:
        return by_part((self.keys & np.uint64(0xFFFFFF)) % np.uint64(parts))


def grams_of(tokens: np.ndarray, sizes: np.ndarray, order: int) -> list[Grams]:
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, keys = [], tokens
    for k in range(order):
        if k:
            keys = mix(np.r_[np.uint64(0), keys[:-1]] * np.uint64(BASE) + tokens)
        valid = np.flatnonzero(place >= k)
        distinct, first, inverse = np.unique(keys[valid], return_index=True, return_inverse=True)
        at = np.full(len(tokens), -1)
        at[valid] = inverse
        found.append(Grams(distinct, valid[first], at))
    return found


class Automaton:
    """States and arcs of the n-grams in ``grams`` that were seen ``totals`` times in training."""

    def __init__(self, grams: list[Grams], totals: list[np.ndarray], train_tokens: int, vocabulary: int, strengths: tuple[float, ...]):
        self.width = max(1, len(grams[0].keys))
        fails, fail_weights = [np.zeros(1, np.int64)], [np.zeros(1)]
        arcs, nexts, weights = [], [], []
        states, reached, smooth = 1, np.zeros(0, np.int64), np.zeros(0)
        for k, (gram, total) in enumerate(zip(grams, totals)):
            seen = total > 0
            if k == 0:
                smooth = self.base = (total + 0.5) / (train_tokens + 0.5 * (vocabulary + 1))
                origin, shorter, used = np.zeros(len(total), np.int64), np.zeros(len(total), np.int64), np.ones(len(total), bool)
            else:
                context, suffix = grams[k - 1].at[gram.first - 1], grams[k - 1].at[gram.first]
                smooth = (total + strengths[k - 1] * smooth[suffix]) / (totals[k - 1][context] + strengths[k - 1])
                origin, shorter, used = reached[context], reached[suffix], seen
            reached = shorter.copy()
            if k + 1 < len(grams):  # a seen context is a state of its own
                reached[seen] = states + np.arange(seen.sum())
                states += int(seen.sum())
                fails.append(shorter[seen])
                fail_weights.append(np.log10(strengths[k] / (total[seen] + strengths[k])))
            arcs.append(origin[used] * self.width + grams[0].at[gram.first][used])
            nexts.append(reached[used])
            weights.append(np.log10(smooth[used]))
        self.fail, self.fail_weight = np.concatenate(fails), np.concatenate(fail_weights)
        order = np.argsort(np.concatenate(arcs))
        self.arcs, self.next, self.weight = (np.concatenate(x)[order] for x in (arcs, nexts, weights))

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each traversal gets to by its next token, and the log-probability of that."""
        after, gained = np.empty_like(state), np.zeros(len(state))
        waiting = np.arange(len(state))
        while len(waiting):
            wanted = state[waiting] * self.width + token[waiting]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            done, arc = waiting[found], arc[found]
            after[done] = self.next[arc]
            gained[done] += self.weight[arc]
            waiting = waiting[~found]
            gained[waiting] += self.fail_weight[state[waiting]]
            state[waiting] = self.fail[state[waiting]]
        return after, gained

    def score(self, tokens: np.ndarray, sizes: np.ndarray, memory: int, segment: int = SEGMENT) -> np.ndarray:
        """The log-probability of each text. ``memory``: how many tokens a state depends on."""
        pieces = -(-sizes // segment)
        text = np.repeat(np.arange(len(sizes)), pieces)
        within = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * segment
        warm = np.minimum(within, memory)
        length = np.minimum(segment, sizes[text] - within) + warm
        order = np.argsort(-length, kind="stable")
        text, warm, length = text[order], warm[order], length[order]
        start = (np.cumsum(sizes) - sizes)[text] + within[order] - warm
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        for t in range(int(length[0]) if len(length) else 0):
            live = int(np.searchsorted(-length, -t, "left"))
            state[:live], gained = self.step(state[:live], tokens[start[:live] + t])
            total[:live] += np.where(t >= warm[:live], gained, 0.0)
        return np.bincount(text, total, len(sizes))


def keys_from_gaps(group: pa.Table) -> np.ndarray:
    """The keys of all rows, each of which has its number of keys, the first one, and the gaps between them."""
    return np.concatenate([np.cumsum(unpack(g, n), dtype=np.uint64) + f for g, n, f in zip(
        group["gaps"].to_pylist(), group["n"].to_numpy(), group["first"].to_numpy().view(np.uint64))])


def count_training(texts: DataFrame, parts: int) -> tuple[int, int]:
    """All tokens of ``text``, and the distinct ones."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tokens, _ = tokens_of(block.column("text"))
            keys = np.unique(tokens)
            for i, (part, places) in enumerate(by_part(keys % np.uint64(parts))):
                own = keys[places]
                yield pa.RecordBatch.from_pydict({"part": [part], "n": [len(own)], "first": own[:1].view(np.int64), "gaps": [pack(np.diff(own, prepend=own[:1]))],
                                                  "tokens": [0 if i else len(tokens)]})

    def count(group: pa.Table) -> pa.Table:
        keys = keys_from_gaps(group)
        return pa.table({"distinct": [len(np.unique(keys))], "tokens": [sum(group["tokens"].to_pylist())]})

    found = (texts.select("text").mapInArrow(distinct, "part long, n long, first long, gaps binary, tokens long")
             .groupBy("part").applyInArrow(count, "distinct long, tokens long").agg(F.sum("tokens"), F.sum("distinct")).first())
    return found[0] or 0, found[1] or 0


def score_texts(docs: DataFrame, held_out: Column, strengths: tuple[float, ...] = STRENGTHS) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from rows where ``held_out`` is not true. Tokens are the words between white space and one end per text.
    ``base_score`` takes each token by itself, ``score`` with the tokens before it (one for each of ``strengths``). A null
    text is an empty one, whose end is scored. Repeated rows count and are scored each time. Without training rows every
    token has probability 1.
    """
    blocks, parts = cut_sizes(docs)
    order = len(strengths) + 1
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train_tokens, vocabulary = count_training(rows.where("not held_out"), parts)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def ask(group: pa.Table) -> pa.Table:
        tokens, sizes = tokens_of(group["text"].combine_chunks())
        learned = np.repeat(~group["held_out"].to_numpy(), sizes)
        out = {"block": [], "length": [], "part": [], "n": [], "first": [], "gaps": [], "counts": []}
        for k, gram in enumerate(grams_of(tokens, sizes, order)):
            counts = np.bincount(gram.at[learned & (gram.at >= 0)], minlength=len(gram.keys))
            for part, places in gram.parts(parts):
                keys = gram.keys[places] >> np.uint64(64 - SENT_BITS if k else 0)  # in rising order, so the gaps are smaller
                sent = (group["block"][0].as_py(), k, part, len(keys), int(keys[:1].view(np.int64)[0]), pack(np.diff(keys, prepend=keys[:1])), pack(counts[places]))
                for name, value in zip(out, sent):
                    out[name].append(value)
        return pa.table(out, schema=pa.schema([("block", pa.int64()), ("length", pa.int32()), ("part", pa.int32()), ("n", pa.int64()), ("first", pa.int64()), ("gaps", pa.binary()), ("counts", pa.binary())]))

    def answer(group: pa.Table) -> pa.Table:
        sizes = group["n"].to_numpy()
        keys = keys_from_gaps(group)
        counts = np.concatenate([unpack(c, n) for c, n in zip(group["counts"].to_pylist(), sizes)])
        distinct, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, counts, len(distinct)).astype(np.int64)
        return pa.table({"block": group["block"], "length": group["length"], "part": group["part"],
                         "totals": pa.array([pack(t) for t in np.split(totals[inverse], np.cumsum(sizes)[:-1])], pa.binary())})

    asked = rows.groupBy("block").applyInArrow(ask, "block long, length int, part int, n long, first long, gaps binary, counts binary")
    answers = asked.groupBy("length", "part").applyInArrow(answer, "block long, length int, part int, totals binary")

    def score(group: pa.Table, answered: pa.Table) -> pa.Table:
        tokens, sizes = tokens_of(group["text"].combine_chunks())
        grams = grams_of(tokens, sizes, order)
        sent = {(k, p): t for k, p, t in zip(*(answered[c].to_pylist() for c in ("length", "part", "totals")))}
        totals = []
        for k, gram in enumerate(grams):
            total = np.zeros(len(gram.keys), np.int64)
            for part, places in gram.parts(parts):
                total[places] = unpack(sent[k, part], len(places))
            totals.append(total)
        model = Automaton(grams, totals, train_tokens, vocabulary, strengths)
        text, token = np.repeat(np.arange(len(sizes)), sizes), grams[0].at
        return pa.table({
            "doc_id": group["doc_id"], "held_out": group["held_out"], "n_tokens": sizes,
            "n_known": np.bincount(text, totals[0][token] > 0, len(sizes)).astype(np.int64),
            "train_tokens": np.full(len(sizes), train_tokens),
            "base_score": np.bincount(text, np.log10(model.base)[token], len(sizes)),
            "score": model.score(token, sizes, order - 1)})

    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
