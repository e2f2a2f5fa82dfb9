"""Benchmark decontamination: find passages of test questions and answers inside documents.

All windows of the normalised benchmark texts go into one Aho-Corasick
automaton, whose letters are whole words, known by number; each document is
normalised and scanned once, and every match is mapped back to its place in the
original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

WINDOW_WORDS = 13
#: Most benchmark text, in bytes, that one automaton holds; it takes up to 100 times as much memory.
BLOCK_BYTES = 4 << 20
#: Document text, in bytes, that a task scans with one of several automata before it builds the next.
SCAN_BYTES = 64 << 20

SCAN = StructType([
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(ArrayType(LongType()))),
    StructField("items", ArrayType(StringType())),
])

#: Letters, digits and all bytes of 0x80 and more make up words; A-Z are lower-cased; the rest becomes a space.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def _normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL)


def windows(text: str | None, size: int = WINDOW_WORDS) -> set[bytes]:
    """All runs of ``size`` consecutive words; a shorter text is one window, a text without words none."""
    words = _normalised(text).split()
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class WindowFinder:
    """Finds windows of (item id, text) pairs in lists of words."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> None:
        owners: dict[bytes, set[str | None]] = {}
        for item, text in items:
            for window in windows(text, size):
                owners.setdefault(window, set()).add(item)
        self._numbers: dict[bytes, int] = {}
        self._found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE) if owners else None
        for window, ids in owners.items():
            key = tuple(self._numbers.setdefault(word, len(self._numbers) + 1) for word in window.split())
            self._found.add_word(key, (len(key), sorted(i for i in ids if i is not None)))
        if owners:
            self._found.make_automaton()

    def matches(self, words: list[bytes]) -> list[tuple[int, int, list[str]]]:
        """First word, end word and item ids of every window in ``words``; 0 stands for words of no item."""
        if not self._found or not words:
            return []
        numbers = tuple(map(self._numbers.get, words, repeat(0)))
        return [(last + 1 - count, last + 1, ids) for last, (count, ids) in self._found.iter(numbers)]


def scan(text: str | None, finder: WindowFinder) -> dict:
    """Word count, hit word ranges and found items; a range is [first word, end word, first character, end character]."""
    plain = _normalised(text)
    words = plain.split()
    hits, items = [], set()
    matches = finder.matches(words)
    if matches:
        inside = np.frombuffer(plain, np.uint8) != 32
        places = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        leads = np.cumsum((np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8) & 0xC0) != 0x80)
        for first, end, ids in sorted(matches, key=lambda match: match[:2]):
            items.update(ids)
            if hits and first <= hits[-1][1]:
                hits[-1][1] = max(hits[-1][1], end)
            else:
                hits.append([first, end])
        for hit in hits:
            last = places[hit[1] - 1] + len(words[hit[1] - 1]) - 1
            hit += [int(leads[places[hit[0]]]) - 1, int(leads[last])]
    return {"n_words": len(words), "hits": hits, "items": sorted(items)}


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in parts of about ``block_bytes``, one at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // block_bytes + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield [(r.item_id, r.text) for r in rows]


def _merge(found: list[dict]) -> dict:
    """One result from those of several automata over the same text."""
    hits: list[list[int]] = []
    for hit in sorted(h for x in found for h in x["hits"]):
        if hits and hit[0] <= hits[-1][1]:
            hits[-1] = [hits[-1][0], max(hits[-1][1], hit[1]), hits[-1][2], max(hits[-1][3], hit[3])]
        else:
            hits.append(list(hit))
    return {"n_words": found[0]["n_words"], "hits": hits, "items": sorted({i for x in found for i in x["items"]})}


def _gathered(batches: Iterator[pa.Array], size: int) -> Iterator[list[pa.Array]]:
    """Batches in groups of about ``size`` bytes."""
    group: list[pa.Array] = []
    for texts in batches:
        group.append(texts)
        if sum(t.nbytes for t in group) >= size:
            yield group
            group = []
    if group:
        yield group


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Adds ``scan``: the words of ``text``, the passages it shares with the benchmark, and the items they come from.

    A passage is a run of words inside occurrences of any window, given as word
    and character ranges. ``docs`` needs ``text``; ``benchmark`` needs
    ``item_id`` and ``text``. A null or empty text has no words and no passages;
    items without an id count for passages but can't be listed; an empty
    benchmark finds nothing. Rows are kept one for one, an existing column named
    ``scan`` is replaced. A benchmark beyond ``block_bytes`` goes into several
    automata of about that size, which each task builds and uses in turn, for
    ``SCAN_BYTES`` of documents at a time.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(items) for items in _blocks(benchmark, block_bytes)]

    @F.arrow_udf(SCAN)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if len(blocks) == 1:
            finder = WindowFinder(blocks[0].value, window)
            for texts in batches:
                yield pa.array([scan(text.as_py(), finder) for text in texts], _ARROW)
            return
        for group in _gathered(batches, SCAN_BYTES):
            parts = []
            for block in blocks:
                finder = WindowFinder(block.value, window)
                parts.append([[scan(text.as_py(), finder) for text in texts] for texts in group])
            for found in zip(*parts, strict=True):
                yield pa.array([_merge(list(same)) for same in zip(*found, strict=True)], _ARROW)

    return docs.withColumn("scan", scanned("text"))


_ARROW = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))])


def hit_words() -> Column:
    """Words of a scanned document that lie inside a passage."""
    return F.aggregate("scan.hits", F.lit(0).cast("long"), lambda total, hit: total + hit[1] - hit[0])


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` of a scanned document lies inside a passage."""
    return (hit_words() > 0) & (share * hit_words() >= F.col("scan.n_words"))
