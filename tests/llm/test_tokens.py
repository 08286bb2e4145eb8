import hashlib
import os
import random
import string
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import table
from tillcast.llm import bpe
from tillcast.llm.bpe import bpe_round_trip
from tillcast.llm.packing import pack_documents, pack_lengths
from tillcast.llm.pieces import offset_encoder
from tillcast.llm.token_counts import count_in_chunks, token_counts


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(spark, word_ids):
    docs = table(spark)
    want = sorted((r.doc_id or -1, len((r.text or "").encode()), len(word_ids(r.text))) for r in docs.collect())
    got = token_counts(docs, vocabulary("word_bpe_49k.json"), limit=100).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


def long_texts():
    """Made-up texts with long words, repeated letters, marks, accents and a special string, where chunks are hard to join."""
    rng = random.Random(6)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    return ["a longer text, with words " * 40, "x" * 500 + " y " + "z" * 90, "ab " * 300 + "q" * 400, "y" + "x" * 901, "abc" * 300, " " * 700 + "a" + " " * 300,
            *(draw(string.ascii_lowercase, 900) for _ in range(20)), *(draw("ab", 700) for _ in range(20)), *(draw("aeE'st! 1é\u0301日🎉\n", 600) for _ in range(40)),
            "so <|endoftext|>" * 50, "'s!'s''t" * 90]


def test_chunks_splice_to_the_whole_count(word_ids):
    encode = offset_encoder(vocabulary("word_bpe_49k.json"))
    for text in long_texts():
        for chunk, overlap in ((20, 14), (64, 14), (300, 40)):
            assert count_in_chunks(encode, text, chunk, overlap) == len(word_ids(text)), text


def test_long_words_merge_in_chunks(word_ids, monkeypatch):
    monkeypatch.setattr(bpe, "LONG_WORD", 50)
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 100)
    monkeypatch.setattr(bpe, "OVERLAP_BYTES", 16)
    texts = long_texts()
    for text, ids in zip(texts, bpe.WordBpe(vocabulary("word_bpe_49k.json")).encode(texts)):
        assert ids.tolist() == word_ids(text), text


def test_encoding_and_decoding_equal_the_library(spark, word_ids):
    docs = table(spark)
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))

    def digests(text):
        ids = word_ids(text)
        return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest())

    got = bpe_round_trip(docs, vocabulary("word_bpe_49k.json")).collect()
    assert sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got) == sorted(digests(r.text) for r in docs.collect())


def test_each_token_is_packed_once_without_padding(spark):
    docs = table(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces = pack_documents(docs, vocabulary("byte_bpe_50k.json")).collect()
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append(p)
    for window in windows.values():
        ends = 0
        for p in sorted(window, key=lambda p: p.offset):
            assert p.offset == ends
            ends += p.length
        assert ends <= 1024 and ends & (ends - 1) == 0
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)


@pytest.mark.parametrize("lengths", [[], [1], [5000], [1, 1, 1], [1023, 1025, 2, 700, 333, 64, 64]])
def test_packed_lengths_add_up(lengths):
    windows = pack_lengths(lengths)
    assert sum(p[2] for w in windows for p in w) == sum(lengths)
    assert all((n := sum(p[2] for p in w)) & (n - 1) == 0 for w in windows)


def test_empty_table(spark):
    none = table(spark).limit(0)
    for result in (token_counts(none, vocabulary("word_bpe_49k.json")), bpe_round_trip(none, vocabulary("word_bpe_49k.json")),
                   pack_documents(none, vocabulary("byte_bpe_50k.json"))):
        assert result.count() == 0
