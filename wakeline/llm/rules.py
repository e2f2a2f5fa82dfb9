"""Quality rules with SQL functions alone: text statistics and a likelihood ratio of hashed n-grams.

The ratio compares how likely a document's words and word pairs are under trusted
documents and under the whole corpus, both as multinomials over hash buckets,
per n-gram. Documents under the threshold look like what the corpus has more of
than trusted texts do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.hashing import bucket, total
from wakeline.llm.sqltext import let, words

BUCKETS = 1 << 13
MIN_RATIO = -0.2
SYMBOLS = "#*$%&|<>"
#: Runs of letters and digits, and runs of other signs; so marks around a word are words too.
_WORDS = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++|[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]++"


def repeated_words(words: Column, size: int = 3) -> Column:
    """Words inside windows of ``size`` words that occur twice or more, the first occurrence included."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            alike = lambda x, k: F.coalesce((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), F.get(s, k - 1)["h"] == x["h"], F.get(s, k + 1)["h"] == x["h"], F.lit(False))
            return F.filter(s, alike)

        inside = F.flatten(F.transform(let(placed, places), lambda x: F.sequence(x["i"], x["i"] + size - 1)))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.size(F.array_distinct(inside))).otherwise(0)

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))))
    return let(F.slice(hashes, 1, F.greatest(F.size(words) - size + 1, F.lit(0))), covered)


def text_statistics(text: str | Column) -> Column:
    """Counts over a text as a struct; all 0 for a null or empty one.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words``.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def counted(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ))

    return let(text, counted)


def _ngrams(text: str | Column) -> Column:
    """Buckets of all words and word pairs."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return let(F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0)), lambda w: F.concat(
        F.transform(w, lambda x: bucket(BUCKETS, x)),
        F.slice(F.transform(w, lambda x, i: bucket(BUCKETS, x, F.get(w, i + 1))), 1, F.greatest(F.size(w) - 1, F.lit(0))),
    ))


def trusted_ratio(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per bucket, the log ratio of its share among trusted documents and in the whole corpus.

    ``trusted`` holds the ``doc_id`` of trusted documents, all of which are used.
    Every document counts for the corpus.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    flagged = docs.select("doc_id", "text").join(ids.withColumn("trusted", F.lit(1)).hint("merge"), "doc_id", "left")
    grams = flagged.select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(_ngrams("text")).alias("bucket"))
    counts = {r.bucket: r for r in grams.groupBy("bucket").agg(F.count("*").alias("all"), F.sum("trusted").alias("good")).collect()}
    size = lambda name: sum(r[name] for r in counts.values()) + BUCKETS
    every, good = size("all"), size("good")
    ratio = lambda r: math.log((r["good"] + 1) / good) - math.log((r["all"] + 1) / every)
    return [ratio(counts[b]) if b in counts else math.log(every / good) for b in range(BUCKETS)]


def trusted_likeness(text: str | Column, ratio: list[float]) -> Column:
    """The mean log ratio of a text's n-grams; 0 without words."""
    return let(_ngrams(text), lambda grams: total(grams, ratio) / F.greatest(F.size(grams), F.lit(1)))


def quality_rules(docs: DataFrame, trusted: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Adds ``stats``, ``likeness``, ``base_failed`` and ``kept`` to every document.

    A text fails outright with fewer than 50 words or with more than half of them
    in repeated windows (so null and empty texts fail); otherwise it is kept if its
    likeness to trusted documents is at least ``min_ratio``. Existing columns of
    those names are replaced. Rows are kept one for one.
    """
    ratio = trusted_ratio(docs, trusted)
    scored = docs.withColumn("stats", text_statistics("text")).withColumn("likeness", trusted_likeness("text", ratio))
    failed = (F.col("stats.n_words") < 50) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= min_ratio))
