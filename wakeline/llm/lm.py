"""Scoring texts with a language model kept in log-frequency Bloom filters.

Words and word pairs are dealt to shards by their hashes. A shard counts all of
its n-grams over the training texts: words exactly, pairs in a Bloom filter, where
one whose count falls in level q is stored q times, with the numbers 1 to q, and
read back by probing number after number until one is missing. The number of
shards grows with the texts, which bounds each for a corpus of any size. Texts
are handled in blocks: a block asks every shard once for each n-gram that it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.compact import ascending, from_ascending, from_planes, planes
from wakeline.llm.texts import Words, mixed, word_chunks, word_table
from wakeline.sources.stage import materialize

#: Text whose n-grams one shard holds, on average.
SHARD_BYTES = 1 << 24
#: Chunks of words in a block.
BLOCK_CHUNKS = 8
#: The least count of each level: small counts are kept exactly, from 8 on two levels share each doubling.
LEVEL_COUNTS = np.array([*range(1, 8), *(int(2 ** (i / 2)) for i in range(6, 120))], np.int64)
BITS_PER_ENTRY = 12
PROBES = 6
PAIR_WEIGHT = 0.4
TABLE = word_table()
#: Stands for the end of a text, and before its first word.
END = np.uint64(1)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of consecutive texts with an end after each, the token before each, and the texts' bounds."""
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    return tokens, np.concatenate([[END], tokens[:-1]]).astype(np.uint64), words.bounds + np.arange(len(words.bounds))


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(0x9E3779B97F4A7C15) + second)


class FrequencyFilter:
    """A Bloom filter from n-gram hashes to counts, rounded down to the least count of their level."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray) -> None:
        levels = np.searchsorted(LEVEL_COUNTS, counts, "right")
        self.size = max(64, int(levels.sum()) * BITS_PER_ENTRY)
        bits = np.zeros(self.size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in self._places(grams[levels >= level], level):
                bits[place] = True
        self.bits = np.packbits(bits)

    def _places(self, grams: np.ndarray, level: int) -> Iterable[np.ndarray]:
        first = mixed(grams + np.uint64(level * 0xD1B54A32D192ED03 % (1 << 64)))
        step = mixed(first) | np.uint64(1)
        return ((first + np.uint64(i) * step) % np.uint64(self.size) for i in range(PROBES))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level that each n-gram was stored with; 0 for one that wasn't."""
        out, left, level = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 0
        while len(left):
            level += 1
            held = np.ones(len(left), bool)
            for place in self._places(grams[left], level):
                held &= (self.bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
            left = left[held]
            out[left] = level
        return out

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The count that each n-gram was stored with; 0 for one that wasn't."""
        return level_counts(self.levels(grams))


def level_counts(levels: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], LEVEL_COUNTS])[np.minimum(levels, len(LEVEL_COUNTS))]


def _blocks(texts: pa.Array) -> Iterator[Words]:
    for chunks in batched(word_chunks(texts, TABLE), BLOCK_CHUNKS):
        sizes = np.concatenate([c.counts for c in chunks])
        yield Words(np.concatenate([c.hashes for c in chunks]), np.concatenate([[0], np.cumsum(sizes)]))


def _joined(parts: pa.ChunkedArray, read: Callable[[bytes], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Arrays stored as bytes, one after another, and where each but the last ends."""
    arrays = [read(part.as_py()) for part in parts]
    return np.concatenate(arrays), np.cumsum([len(part) for part in arrays])[:-1]


def _numbers(kind: type) -> Callable[[bytes], np.ndarray]:
    return lambda data: np.frombuffer(data, kind)


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct grams in ascending order, the sum of each one's counts, and where each given gram is among them."""
    names, at = np.unique(grams, return_inverse=True)
    return names, np.bincount(at, counts, len(names)).astype(np.int64), at


_ASKED = {"block": "long", "shard": "int", "words": "binary", "word_n": "binary", "pairs": "binary", "pair_n": "binary", "places": "binary", "bounds": "binary", "learned": "long"}
_ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _asked(docs: DataFrame, shards: int) -> DataFrame:
    """Per block, a row for each shard with the n-grams to look up there and their training counts, and one with its texts.

    The row with the texts has no shard, the block's words, the most frequent first, the place
    of each token among them, and the texts' other columns. Hashes are sent as their distance
    from the shard's first one; of a pair's, the upper 32 bits are enough inside a shard.
    """
    edges = np.array([(i << 64) // shards for i in range(shards)], np.uint64)
    cut = max(0, 33 - shards.bit_length())

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, others = 0, batch.column("doc")
            schema = pa.schema([*((name, _ARROW[kind]) for name, kind in _ASKED.items()), ("docs", pa.list_(others.type))])
            row = lambda docs, size, **values: pa.record_batch([*(pa.array(values.get(f.name, [None] * size), f.type) for f in list(schema)[:-1]), docs], schema=schema)
            for block in _blocks(batch.column("text")):
                last = first + len(block.counts)
                tokens, before, bounds = _tokens(block)
                learned = np.repeat(batch.column("training").slice(first, last - first).to_numpy(zero_copy_only=False), np.diff(bounds))
                words, word_n, places = _summed(tokens, learned)
                pairs, pair_n, _ = _summed(_pair(before, tokens), learned)
                number = batch.column("row")[first].as_py()
                common = np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")
                rank = np.empty_like(common)
                rank[common] = np.arange(len(common))
                own = pa.ListArray.from_arrays(pa.array([0, last - first], pa.int32()), others.slice(first, last - first))
                yield row(own, 1, block=[number], words=[words[common].tobytes()], places=[planes(rank[places])], bounds=[bounds.astype(np.int64).tobytes()], learned=[int(learned.sum())])
                split = lambda names, values: np.split(values, np.searchsorted(names, edges[1:]))
                hashes = lambda names, shift: [ascending((part - edge) >> np.uint64(shift)) for part, edge in zip(split(names, names), edges, strict=True)]
                yield row(
                    pa.nulls(shards, schema.field("docs").type), shards, block=[number] * shards, shard=range(shards),
                    words=hashes(words, 0), word_n=[planes(n) for n in split(words, word_n)],
                    pairs=hashes(pairs, cut), pair_n=[planes(n) for n in split(pairs, pair_n)],
                )
                first = last

    kind = ", ".join(f"{name} {kind}" for name, kind in _ASKED.items())
    return docs.mapInArrow(asked, f"{kind}, docs array<{docs.schema['doc'].dataType.simpleString()}>")


def _answers(asked: pa.Table) -> pa.Table:
    """What one shard knows of the n-grams that each block asks for: exact counts of words, levels of pairs.

    ``distinct`` adds up to the shard's number of training words.
    """
    words, ends = _joined(asked["words"], from_ascending)
    _, word_n, at = _summed(words, _joined(asked["word_n"], from_planes)[0])
    pairs, pair_ends = _joined(asked["pairs"], from_ascending)
    names, pair_n, where = _summed(pairs, _joined(asked["pair_n"], from_planes)[0])
    levels = FrequencyFilter(names[pair_n > 0], pair_n[pair_n > 0]).levels(names)
    return pa.table({
        "block": asked["block"], "shard": asked["shard"],
        "word_n": pa.array([planes(part) for part in np.split(word_n[at], ends)], pa.binary()),
        "levels": pa.array([part.tobytes() for part in np.split(levels[where], pair_ends)], pa.binary()),
        "distinct": pa.array([int((word_n > 0).sum())] + [0] * (len(asked) - 1), pa.int64()),
    })


def log_probability(own: np.ndarray, context: np.ndarray, both: np.ndarray, size: int) -> np.ndarray:
    """Base-10 logarithm of tokens' probabilities, from the counts of each, of the one before it and of the pair, among ``size`` tokens."""
    plain = np.maximum(own, 1) / (size + 1)
    after = np.where(own > 0, np.minimum(both / np.maximum(context, 1), 1), 0)
    return np.log10(np.where(context > 0, PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * plain, plain))


def language_scores(docs: DataFrame, training: Column, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` without ``text``, with the tokens and log probabilities (base 10) of each text.

    The model learns from the rows where ``training`` is true. Tokens are the
    words of a text and one end. ``base_score`` is the add-one unigram score from
    exact counts, ``score`` the model's own; ``n_known`` counts tokens that occur in
    training texts and ``train_tokens`` all tokens of those. A null or empty text
    has only its end. Without training texts every token is unseen. Rows are kept one for
    one; existing columns with these names are replaced.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(-(-size // shard_bytes), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(training, F.lit(False)).alias("training"), "text",
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("doc"),
    )
    asked = materialize(spark, _asked(rows, shards), "ngrams")
    questions = asked.where("shard is not null").select("block", "shard", "words", "word_n", "pairs", "pair_n")
    answers = materialize(spark, questions.groupBy("shard").applyInArrow(_answers, "block long, shard int, word_n binary, levels binary, distinct long"), "counts")
    blocks = asked.where("shard is null").select("block", "words", "places", "bounds", "learned", "docs")
    tokens = int(blocks.agg(F.sum("learned")).first()[0] or 0)
    distinct = int(answers.agg(F.sum("distinct")).first()[0] or 0)

    def scored(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("shard")
        part = lambda name, kind: _joined(block[name], _numbers(kind))[0]
        places, bounds, names = from_planes(block["places"][0].as_py()), part("bounds", np.int64), part("words", np.uint64)
        counts = np.empty(len(names), np.int64)
        counts[np.argsort(names)] = _joined(found["word_n"], from_planes)[0]
        own, after = counts[places], names[places]
        context = np.concatenate([counts[names == END], own[:-1]])
        where = np.unique(_pair(np.concatenate([[END], after[:-1]]), after), return_inverse=True)[1]
        both = level_counts(_joined(found["levels"], _numbers(np.uint8))[0])[where]
        sums = lambda v: np.add.reduceat(v, bounds[:-1])
        return pa.table({
            "doc": pa.concat_arrays(block["docs"].chunks).flatten(), "n_tokens": np.diff(bounds), "n_known": sums((own > 0).astype(np.int64)),
            "base_score": sums(np.log10(own + 1.0)) - np.diff(bounds) * np.log10(tokens + distinct + 1.0),
            "score": sums(log_probability(own, context, both, tokens)),
        })

    kind = f"doc {rows.schema['doc'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    found = blocks.groupBy("block").cogroup(answers.drop("distinct").groupBy("block")).applyInArrow(scored, kind)
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c != "text" and c.lower() not in new]
    return found.withColumn("train_tokens", F.lit(tokens).cast("long")).select(*kept, *new)
