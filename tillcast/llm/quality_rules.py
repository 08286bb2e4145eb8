"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.sources.storage import materialize

WHITE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _neighbours(column: str) -> Column:
    return F.slice(column, F.lit(2), F.greatest(F.size(column) - 1, F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``measured`` of word, symbol, line and repetition counts.

    A null text has no words. ``n_repeat_words`` counts words in three-word windows that the
    text holds twice or more: windows are hashed and sorted, and equal neighbours repeat.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    hashed = lambda c: F.zip_with(c, _neighbours(c), lambda a, b: F.xxhash64(a, b))
    words = docs.select(row, text.alias("text"), F.array_remove(F.split(text, WHITE), "").alias("words"), lines.alias("lines"))
    pairs = words.withColumn("pairs", hashed("words"))
    triples = pairs.withColumn("hashes", hashed("pairs")).withColumn("windows", F.slice("hashes", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    places = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = triples.withColumn("places", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), places))
    repeated = F.flatten(F.zip_with("places", _neighbours("places"), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>"))))
    covered = F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda i: F.array(i, i + 1, i + 2)))))
    counts = {
        "n_words": F.size("words"), "word_chars": F.char_length(F.regexp_replace("text", WHITE, "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")), "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.col("places").isNull(), 0).otherwise(covered),
    }
    return sorted_.select("row.*", F.struct(*[c.cast("long").alias(n) for n, c in counts.items()]).alias("measured"))


#: Smallest spread that each ratio is taken to have, so that uniform groups don't reject small deviations.
LEAST_SPREAD = {"symbol_ratio": 0.02, "word_length": 0.3, "duplicate_lines": 0.1, "repeated_words": 0.1}
#: Of these, low values are outliers too.
TWO_SIDED = {"word_length"}
SPREADS = 4.0
MIN_GROUP = 200
SKETCH_K = 400
#: So many groups are sent to every task; more are joined by shuffling the documents.
MOST_BROADCAST = 50_000


def _ratios() -> dict[str, Column]:
    m = lambda name: F.col(f"measured.{name}")
    part = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    return {"symbol_ratio": part(m("n_symbols"), m("n_words")), "word_length": part(m("word_chars"), m("n_words")),
            "duplicate_lines": part(m("n_dup_lines"), m("n_lines")), "repeated_words": part(m("n_repeat_words"), m("n_words"))}


def base_failed() -> Column:
    """Too short, or more than half of it repeated."""
    m = F.col("measured")
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


def thresholds(measured: DataFrame) -> DataFrame:
    """The allowed range of each ratio per ``lang`` and ``source``, from mergeable quantile sketches.

    Documents that fail the fixed rules don't count. The range reaches ``SPREADS`` interquartile ranges beyond the
    quartiles. A pair with fewer than ``MIN_GROUP`` documents has quartiles between its own and those of its language's
    merged sketches, the nearer to its own the more documents it has.

    Junk in more than a quarter of a source moves a quartile. So a range reaches no further than the wider of two others:
    that of the language's other sources, which counts in part while they have fewer than ``MIN_GROUP`` documents, and that around
    the median by the narrower half of the middle documents. The second leaves room to a source unlike all others.
    """
    names = list(LEAST_SPREAD)
    groups = (measured.where(~base_failed()).select("lang", "source", *[c.alias(n) for n, c in _ratios().items()])
              .groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(n, SKETCH_K).alias(n) for n in names]))
    language = Window.partitionBy("lang")
    before, after = (language.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("source"), F.desc("source")))
    merged = {"n_others": F.sum("n").over(language) - F.col("n")}
    for name in names:
        merge = F.kll_merge_agg_double(name)
        merged |= {f"all_{name}": merge.over(language), f"before_{name}": merge.over(before), f"after_{name}": merge.over(after)}
    limits = []
    share, other_share = (F.least(F.col(n) / MIN_GROUP, F.lit(1.0)) for n in ("n", "n_others"))
    between = lambda part, a, b: part * a + (1 - part) * b
    for name in names:
        least = F.lit(LEAST_SPREAD[name])
        quantiles = lambda sketch: [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75)]
        low, middle, high = [between(share, own, common) for own, common in zip(quantiles(F.col(name)), quantiles(F.col(f"all_{name}")))]
        reach = SPREADS * F.greatest(high - low, least)
        inner = (SPREADS + 0.5) * F.greatest(2 * F.least(middle - low, high - middle), least)
        first, last = F.col(f"before_{name}"), F.col(f"after_{name}")
        others = F.when(F.col("has_before") & F.col("has_after"), F.kll_sketch_merge_double(first, last)).when(F.col("has_before"), first).when(F.col("has_after"), last)
        other_low, _, other_high = quantiles(others)
        other_reach = SPREADS * F.greatest(other_high - other_low, least)
        # without other sources their range is null, which greatest and least leave out
        lowest = F.least(middle - inner, between(other_share, other_low - other_reach, middle - inner))
        highest = F.greatest(middle + inner, between(other_share, other_high + other_reach, middle + inner))
        limits.append(F.struct((F.greatest(low - reach, lowest) if name in TWO_SIDED else F.lit(0.0)).alias("low"), F.least(high + reach, highest).alias("high")).alias(name))
    merged |= {"has_before": F.count("*").over(before) > 0, "has_after": F.count("*").over(after) > 0}
    return groups.withColumns(merged).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*limits).alias("limits"))


def quality_verdicts(measured: DataFrame) -> DataFrame:
    """``measured`` (from ``measure``, stored) with booleans ``base_failed`` and ``kept``.

    A document stays if it passes the fixed rules and all its ratios lie in the range of its language and
    source. Null languages and sources form groups of their own. An empty table gives an empty result.
    Columns of ``measured`` named ``base_failed`` or ``kept`` are replaced.
    """
    usual = [c.between(F.col(f"limits.{n}.low"), F.col(f"limits.{n}.high")) for n, c in _ratios().items()]
    within = usual[0] & usual[1] & usual[2] & usual[3]
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    failed = base_failed()
    limits = materialize(thresholds(measured))
    if limits.count() <= MOST_BROADCAST:
        limits = F.broadcast(limits)
    return (measured.join(limits, same, "left")
            .withColumns({"kept": ~failed & F.coalesce(within, F.lit(True)), "base_failed": failed})
            .select(*[c for c in measured.columns if c not in ("kept", "base_failed")], "base_failed", "kept"))
