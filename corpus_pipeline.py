"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, and returns the columns of ``documents``;
the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import ngram_join, packing, quality_rules, repeated_passages, secret_scan
from tillcast.sources.storage import materialize, run_folder


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or unusual for their language and source."""
    rows = docs.select("text", "lang", "source", F.struct(*docs.columns).alias("document"))
    measured = materialize(quality_rules.measure(rows).drop("text"))
    return quality_rules.quality_verdicts(measured).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies. Ids may repeat, so rows go by id and text."""
    key = "_".join(["key", *docs.columns])  # a name that no column has
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = ngram_join.ngram_join(keyed.select(F.col(key).alias("doc_id"), "text"))
    stays = groups.where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(stays, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or an earlier place, has word for word."""
    return _with_length(repeated_passages.remove_repeats(docs, counts=False))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return _with_length(secret_scan.redact_secrets(docs, secret_scan.fit_secret_net(docs)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the texts into windows of at most 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeats),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
