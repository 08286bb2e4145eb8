"""Corpus jobs: functions of (spark, data_dir) over ``documents`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (bpe, language_id, license_scan, lm_scoring, ngram_join, packing, quality_rules, repeated_passages, secret_scan,
                          token_counts, tokenizer_alignment, vector_duplicates, whitening)
from tillcast.sources.storage import materialize


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_scan(_documents(spark, data_dir))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether they are usual for its language and source."""
    measured = materialize(quality_rules.measure(_documents(spark, data_dir)).select("doc_id", "lang", "source", "measured"))
    counts = [f"measured.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality_rules.quality_verdicts(measured).select("doc_id", *counts, "base_failed", "kept")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of the documents that aren't held out."""
    return language_id.language_report(_documents(spark, data_dir))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document and where they stand."""
    return secret_scan.secret_report(_documents(spark, data_dir))


def join_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return ngram_join.ngram_join(_documents(spark, data_dir))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier."""
    return repeated_passages.repeat_report(_documents(spark, data_dir))


def join_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_duplicates.vector_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed the context."""
    return token_counts.token_counts(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return bpe.bpe_round_trip(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into windows of at most 1024 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"))


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of every usable embedding."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    return lm_scoring.score_texts(_documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    return tokenizer_alignment.align_tokenizers(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
