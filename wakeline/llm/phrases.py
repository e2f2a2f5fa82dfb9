"""Phrases of two to four words that occur together more often than their parts do apart.

Counts are kept as stripes: a prefix has a counter for each word that follows it. A
frequent prefix can have any number of next words, so a stripe is stored as one row for
each of them, (prefix, next word, count), and stripes are merged row by row. Blocks of
documents make stripes of one-word prefixes first. Those pairs that reach the least
count are sent back to the blocks that hold them, which then make stripes of
longer prefixes from frequent pairs alone. The merged stripes hold all that a score needs:
the count of a phrase, the totals of its parts, and the most frequent phrase one
word longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.compact import from_planes, planes
from wakeline.llm.texts import mixed, run_hashes, run_starts, text_chunks, word_table
from wakeline.sources.stage import materialize

LEAST_COUNT = 30
LISTED = 2000
#: A phrase goes if one that holds it has this share (in percent) of its count.
CONTAINED_PERCENT = 80
#: Megabytes of text in a block, about.
BLOCK_CHUNKS = 8
#: A phrase doesn't reach across these.
BREAKS = b".,;:!?\n\v\f\r"
TABLE = word_table(b" \t", BREAKS)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Parts that each language's phrases are first ranked in.
RANKED_PARTS = 64


def _words(data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Words of consecutive texts, with 0 at each break and after each text; and each distinct word's hash, text and owner of one occurrence."""
    starts = run_starts(data, offsets, TABLE)
    kinds = TABLE.kind[data]
    bounds = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    hashes = mixed(run_hashes(TABLE.value[data], starts) + seeds[owner]).view(np.int64)
    hashes[kinds[starts] == 2] = 0
    names, first = np.unique(hashes, return_index=True)
    names, first = names[names != 0], first[names != 0]
    changes = np.unique(np.concatenate([np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, offsets[1:]]))
    ends = changes[np.searchsorted(changes, starts[first], "right")]
    sizes = ends - starts[first]
    stops = np.cumsum(sizes)
    letters = _LOWER[data[np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts[first] - stops + sizes, sizes)]]
    texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.concatenate([[0], stops])), pa.py_buffer(letters))
    return np.insert(hashes, bounds[1:], 0), names, texts, owner[first]


_BLOCK = "block long, tokens binary, words array<struct<word: long, lang: string, text: string, n: long>>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block: its distinct words, the most frequent first, and its text as their numbers from 1, with 0 for breaks."""
    for batch in batches:
        seeds, langs = batch.column("seed").to_numpy().view(np.uint64), batch.column("lang")
        first = 0
        for number, chunks in enumerate(batched(text_chunks(batch.column("text")), BLOCK_CHUNKS)):
            found = []
            for data, offsets in chunks:
                last = first + len(offsets) - 1
                *of, owner = _words(data, offsets, seeds[first:last])
                found.append((*of, langs.take(pa.array(owner + first))))
                first = last
            tokens = np.concatenate([f[0] for f in found])
            names, at = np.unique(np.concatenate([f[1] for f in found]), return_index=True)
            places = np.searchsorted(names, tokens)
            counts = np.bincount(places[tokens != 0], minlength=len(names))
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(names) + 1, np.int64)
            rank[order] = np.arange(1, len(names) + 1)
            texts, owners = (pa.concat_arrays([f[i] for f in found]).take(pa.array(at[order])).cast(pa.string()) for i in (2, 3))
            words = pa.StructArray.from_arrays(
                [pa.array(names[order]), owners, texts, pa.array(counts[order])],
                ["word", "lang", "text", "n"],
            )
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([batch.column("row")[0].as_py() + number]),
                "tokens": pa.array([planes(np.where(tokens == 0, 0, rank[places]))], pa.binary()),
                "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
            })


def _pairs(tokens: np.ndarray, words: int) -> np.ndarray:
    """A number for each two tokens in a row; -1 across a break."""
    return np.where((tokens[:-1] > 0) & (tokens[1:] > 0), tokens[:-1] * (words + 1) + tokens[1:], -1)


def _short_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What follows each single word of a block."""
    for batch in batches:
        for i in range(len(batch)):
            words = np.concatenate([[0], batch.column("words")[i].values.field("word").to_numpy()])
            pairs, counts = np.unique(_pairs(from_planes(batch.column("tokens")[i].as_py()), len(words)), return_counts=True)
            counts, pairs = counts[pairs >= 0], pairs[pairs >= 0]
            first, after = np.divmod(pairs, len(words) + 1)
            block = np.full(len(pairs), batch.column("block")[i].as_py())
            for a in range(0, len(pairs), 1 << 16):
                part = slice(a, a + (1 << 16))
                yield pa.RecordBatch.from_pydict({"block": block[part], "a": words[first[part]], "b": words[after[part]], "n": counts[part]})


def _long_stripes(block: pa.Table, frequent: pa.Table) -> pa.Table:
    """What follows each two and three words of a block in which all neighbours are frequent pairs."""
    words = np.concatenate([[0], block["words"].combine_chunks().flatten().field("word").to_numpy()])
    tokens = from_planes(block["tokens"][0].as_py())
    order = np.argsort(words[1:]) + 1
    place = lambda column: order[np.searchsorted(words[1:], frequent[column].to_numpy(), sorter=order - 1)]
    known = np.sort(place("a") * (len(words) + 1) + place("b"))
    pairs = _pairs(tokens, len(words))
    at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
    held = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
    three, four = held[:-1] & held[1:], held[:-2] & held[1:-1] & held[2:]
    out = []
    for starts, last in ((np.flatnonzero(three), 1), (np.flatnonzero(four), 2)):
        keys, counts = np.unique(at[starts] * max(len(known), 1) + at[starts + last], return_counts=True)
        (a, b), (c, d) = (np.divmod(known[i], len(words) + 1) if len(keys) else (keys, keys) for i in np.divmod(keys, max(len(known), 1)))
        a, b, c, d = (words[i] for i in ((a, b, d, np.zeros_like(d)) if last == 1 else (a, b, c, d)))
        out.append(pa.table({"a": a, "b": b, "c": c, "d": pa.array(d, mask=d == 0), "n": counts}))
    return pa.concat_tables(out)


def _scored(parts: DataFrame) -> DataFrame:
    """Phrases of two words and more with the lowest score of their cuts, without those that a longer one stands for.

    ``parts`` has the stripes of all lengths: words, language (of single words), count.
    """
    phrases = parts.where(F.size("words") > 1)
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"before": F.slice("words", 1, F.col("k")), "after": F.slice("words", F.col("k") + 1, F.lit(4))})
    left = parts.select(F.col("words").alias("before"), F.col("n").alias("l"), "lang")
    right = parts.select(F.col("words").alias("after"), F.col("n").alias("r"))
    # Decimal numbers: the product may not fit 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000bd) div (cast(l as decimal(20, 0)) + cast(r as decimal(20, 0)))")
    scored = cuts.join(left, "before").join(right, "after").groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))
    size = F.size("words")
    longer = parts.where(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n")
    longer = longer.groupBy("words").agg(F.max("n").alias("longest"))
    # A longer phrase is never more frequent than one inside it, so those with one more word decide.
    kept = scored.join(longer, "words", "left").where("longest is null or cast(longest as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {0}".format(CONTAINED_PERCENT))
    return kept.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _rank(function: Column, within: list[str], order: list[Column]) -> Column:
    return function.over(Window.partitionBy(*within).orderBy(*order))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of each ``lang``: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased. Words lie between spaces and tabs; phrases don't reach across
    line breaks or ``.,;:!?``. ``a`` is how often a phrase occurs, ``least`` times or more. Cut in
    two, its parts occur ``l`` and ``r`` times, and it scores 2,000,000 a / (l + r), rounded
    down; the cut with the lowest score counts. Phrases inside a longer one that is
    almost as frequent are left out. ``n`` counts the language's words. Equal scores are
    ordered by count, then phrase. Texts without a language are one of their own,
    ``und``; null and empty texts have no words, and repeated rows count each.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    rows = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("seed"), F.monotonically_increasing_id().alias("row"))
    blocks = materialize(spark, rows.mapInArrow(_blocks, _BLOCK), "word-blocks")
    words = blocks.select(F.inline("words")).groupBy("word", "lang", "text").agg(F.sum("n").alias("n"))
    words = materialize(spark, words, "words")
    texts = blocks.select("block", "tokens", F.transform("words.word", lambda w: F.struct(w.alias("word"))).alias("words"))
    stripes = texts.mapInArrow(_short_stripes, "block long, a long, b long, n long")
    # The total goes to every block that holds the pair in the same shuffle that adds it up.
    total = F.sum("n").over(Window.partitionBy("a", "b"))
    frequent = materialize(spark, stripes.withColumn("total", total).where(F.col("total") >= least).drop("n"), "pairs")
    pairs = frequent.groupBy("a", "b").agg(F.max("total").alias("n"))
    longer = texts.withColumnRenamed("block", "own").groupBy("own").cogroup(frequent.select("block", "a", "b").groupBy("block")).applyInArrow(_long_stripes, "a long, b long, c long, d long, n long")
    longer = longer.groupBy("a", "b", "c", "d").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    none = F.lit(None).cast("string").alias("lang")
    parts = words.where(F.col("n") >= least).select(F.array("word").alias("words"), "lang", "n")
    parts = parts.unionByName(pairs.select(F.array("a", "b").alias("words"), none, "n"))
    parts = parts.unionByName(longer.select(F.array_compact(F.array("a", "b", "c", "d")).alias("words"), none, "n"))
    scored = _scored(materialize(spark, parts, "stripes"))
    best = [F.desc("score"), F.desc("a")]
    near = scored.withColumn("part", F.pmod(F.xxhash64("words"), F.lit(RANKED_PARTS)))
    for within in (["lang", "part"], ["lang"]):
        near = near.withColumn("place", _rank(F.rank(), within, best)).where(F.col("place") <= listed)
    near = materialize(spark, near.drop("place", "part"), "best-phrases")
    spelled = near.select("words", F.posexplode("words").alias("at", "word")).join(words.select("word", "text"), "word")
    spelled = spelled.groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = near.join(spelled, "words").withColumn("rank", _rank(F.row_number(), ["lang"], [*best, F.asc("phrase")]).cast("long"))
    return ranked.where(F.col("rank") <= listed).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
