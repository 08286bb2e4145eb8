"""Licence phrases and notices in documents, by an exact set-similarity join.

Phrases are found where their words stand one after the other. Notices are templates: a block
of text matches one if it holds at least ``CONTAINMENT`` of its distinct words. The words
of all templates are ordered by how many documents hold them, rarest first. A block can
only match a template if it holds one of the template's first ``size - need + 1`` words
(prefix filter), has ``need`` template words at all (length filter) and has enough of them left from that
word on (positional filter); what passes is verified on the whole word sets. The join is exact: no
block above the threshold is missed. Blocks are 64 words long and start every 32 words, so that
each passage of up to 33 words lies whole in one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose words must stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Public licence notices, with the label that each one gives.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
]
CONTAINMENT = 0.9
#: The matching words must stand within so many times the notice's length.
STRETCH = 1.5

#: Everything but digits, letters a-z and characters beyond ASCII, after lower-casing.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _joined_words(text: Column) -> Column:
    """The lower-cased words of a text with one space between them; empty for a null text."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, " "))


def _count_spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_hits(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key`` and the places of ``PHRASES`` in each row's text."""
    starts = " (?=(?:" + "|".join(PHRASES) + ") )"
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.concat(F.lit(" "), _joined_words(F.col("text")), F.lit(" ")).alias("words"))
            .select("doc_id", "text_key", "words", F.when(F.col("words") == "  ", 0).otherwise(_count_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
                    F.split("words", starts).alias("parts")))
    found = F.size("parts") > 1
    labels = F.array_sort(F.array_compact(F.array(*[F.when(F.contains("words", F.lit(f" {p} ")), label) for p, label in PHRASES.items()])))
    return rows.select(
        "doc_id", "text_key", "n_words", (F.size("parts") - 1).cast("long").alias("n_base"),
        F.when(found, _count_spaces(F.col("parts")[0])).alias("first_word"),
        F.when(found, F.col("n_words") - _count_spaces(F.element_at("parts", -1))).alias("last_word"),
        labels.alias("base_labels"))


def notice_matches(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, text_key, labels, containment`` of the texts that hold ``containment`` of a notice's words close together.

    Texts are cut into overlapping blocks, so long that a passage of ``STRETCH`` times the longest notice lies whole in one. The
    filters find the blocks with enough words of a notice; a match then needs them within ``STRETCH`` times that notice's length.
    ``notices`` is a list on the driver, so its words are few; only their document counts are collected.
    Equal rows of ``docs`` give one row.
    """
    words = F.split(_joined_words(F.col("text")), " ")
    spark = docs.sparkSession
    found = spark.createDataFrame([(t,) for _, t in notices], "text string").select(F.size(words), F.array_distinct(words)).collect()
    wanted, reach = [row for _, row in found], [math.ceil(STRETCH * size) for size, _ in found]
    step = max(reach)
    vocabulary = sorted({w for row in wanted for w in row})
    literal = lambda items: F.array(*map(F.lit, items))
    counts = dict(docs.select(F.explode(F.array_intersect(literal(vocabulary), words)).alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    place = {w: i for i, w in enumerate(order)}
    index = []
    for (label, _), row, near in zip(notices, wanted, reach):
        row, need = sorted(row, key=place.get), math.ceil(containment * len(row) - 1e-9)
        index += [(row[i], i, label, row, need, near) for i in range(len(row) - need + 1)]
    prefixes = spark.createDataFrame(index, "word string, place int, label string, notice array<string>, need int, near int")
    blocks = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), words.alias("words"))
              .where(F.arrays_overlap("words", literal(sorted({i[0] for i in index}))))
              .select("doc_id", "text_key", F.explode(F.transform(
                  F.sequence(F.lit(0), F.floor((F.size("words") - 1) / step).cast("int")),
                  lambda i: F.slice("words", i * step + 1, F.lit(2 * step)))).alias("passage"))
              .withColumn("block", F.array_intersect(literal(order), "passage"))
              .where(F.size("block") >= min(i[4] for i in index)))
    left = F.least(F.size("notice") - F.col("place"), F.size("block") - F.col("at"))
    places = F.sequence(F.lit(1), F.size("passage"))
    overlap = F.array_max(F.transform(places, lambda i: F.size(F.array_intersect(F.slice("passage", i, F.col("near")), "notice"))))
    return (blocks.select("doc_id", "text_key", "passage", "block", F.posexplode("block").alias("at", "word"))
            .join(F.broadcast(prefixes), "word")
            .where((F.size("block") >= F.col("need")) & (left + F.least("place", "at") >= F.col("need")))
            .where(F.size(F.array_intersect("block", "notice")) >= F.col("need"))
            .withColumn("overlap", overlap).where("overlap >= need")
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set("label").alias("labels"), F.max(F.col("overlap") / F.size("notice")).alias("containment")))


def license_scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of each row of ``docs``, which needs ``doc_id`` and ``text``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of phrases and the words
    at which the first and last start; ``base_labels`` and ``labels``: of phrases alone and of
    notices too, sorted and comma-joined; ``score``: largest share of a phrase's or notice's
    words found together, 0 if none is. Null and empty texts have no words; repeated rows give a row each.
    """
    hits, notices = phrase_hits(docs), notice_matches(docs)
    same = hits.doc_id.eqNullSafe(notices.doc_id) & (hits.text_key == notices.text_key)
    none = F.array().cast("array<string>")
    return hits.join(notices, same, "left").select(
        hits.doc_id, "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce("labels", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))
