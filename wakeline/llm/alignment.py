"""Which tokens of two tokenizers cover the same text, and how often a pair of tokens does so in a corpus.

Both tokenizers split a text into runs of bytes. Where a token of each ends at the same
byte, the text can be cut: what lies between two such places is a group, and every
token of one kind in it is linked to every token of the other. Parts between spaces
are aligned once each and looked up afterwards. How many documents hold a linked
pair is counted over the whole corpus, first within blocks of documents, which then
ask for the totals of their own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from wakeline.llm.compact import from_planes, planes
from wakeline.llm.parts import ByteLevelTokenizer, Lists, PartMemory, joined
from wakeline.llm.texts import text_chunks
from wakeline.sources.stage import materialize

#: Megabytes of text in a block, about.
BLOCK_CHUNKS = 4
#: Distinct parts whose alignment a task remembers.
REMEMBERED = 300_000
#: Links beyond which a group's equal pairs are counted before they are written out.
LARGE_GROUP = 1 << 16
_SPACE = "▁"
_NEW = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")


def byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level BPE stands for: printable ones for themselves, the others for those from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Up to where in each of two token lists the groups reach, from the byte at which each token ends."""
    index_a = {end: i for i, end in enumerate(ends_a.tolist(), 1)}
    index_b = {end: i for i, end in enumerate(ends_b.tolist(), 1)}
    common = sorted(index_a.keys() & index_b.keys())
    return np.array([index_a[end] for end in common], np.int64), np.array([index_b[end] for end in common], np.int64)


def links(a: np.ndarray, b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair of ids and number of each link; inside a large group, equal pairs are given together."""
    sizes_a, sizes_b = np.diff(stops_a, prepend=0), np.diff(stops_b, prepend=0)
    large = np.flatnonzero(sizes_a * sizes_b > LARGE_GROUP)
    counts = sizes_a * sizes_b
    counts[large] = 0
    group = np.repeat(np.arange(len(counts)), counts)
    at_a, at_b = np.divmod(np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts), sizes_b[group])
    pairs = a[(stops_a - sizes_a)[group] + at_a] << 32 | b[(stops_b - sizes_b)[group] + at_b]
    found = [(group, pairs, np.ones(len(group), np.int64))]
    for g in large.tolist():
        ids_a, times_a = np.unique(a[stops_a[g] - sizes_a[g] : stops_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[stops_b[g] - sizes_b[g] : stops_b[g]], return_counts=True)
        found.append((np.full(len(ids_a) * len(ids_b), g), (ids_a[:, None] << 32 | ids_b).ravel(), np.outer(times_a, times_b).ravel()))
    group, pairs, times = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.argsort(group, kind="stable") if len(large) else slice(None)
    return group[order], pairs[order], times[order]


def _table(names: list[bytes]) -> Lists:
    table = Lists(np.uint8)
    table.add(np.frombuffer(b"".join(names), np.uint8), np.fromiter(map(len, names), np.int64, len(names)))
    return table


class Aligner:
    """Aligns texts under a byte-level BPE (A) and a SentencePiece BPE (B), given the contents of their files."""

    def __init__(self, model_a: bytes, model_b: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model_b)
        normal = proto.normalizer_spec
        crossing = any(_SPACE in p.piece.lstrip(_SPACE) or "\n" in p.piece for p in proto.pieces)
        if crossing or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix or not proto.trainer_spec.byte_fallback:
            raise ValueError("the second model changes texts before it splits them, or has pieces that cross words")
        self._a, self._b = ByteLevelTokenizer(model_a), SentencePieceProcessor(model_proto=model_b)
        letters = byte_values()
        names = {i: bytes(letters[c] for c in token) for i, token in self._a.vocabulary.items()}
        self._size = max(max(names) + 1, len(proto.pieces))
        self._bytes_a = _table([names.get(i, b"") for i in range(self._size)])
        self._bytes_b = _table([bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace(_SPACE, " ").encode() for p in proto.pieces])
        self._written = _table([b"%d%c" % (i, mark) for mark in b",|;" for i in range(self._size)])
        self._forget()
        self._memory = PartMemory(self._learn, self._forget, REMEMBERED)

    def _forget(self) -> None:
        """Per part: tokens of A and B, groups, links, and whether both give its bytes; its groups as text; its linked pairs and how often each."""
        self._counts, self._texts = Lists(np.int64), Lists(np.uint8)
        self._pairs, self._times = Lists(np.int64), Lists(np.int64)

    def _learn(self, parts: list[str]) -> int:
        """Aligns new parts. B puts a space before what it is given; a line break keeps it off the part, and both are left out again."""
        a, sizes_a = self._a.encode(parts)
        of_b = [ids[2:] for ids in self._b.encode(["\n" + part for part in parts], num_threads=1)]
        good = np.ones(len(parts), bool)
        b, sizes_b = joined(of_b)
        whole = "".join(parts).encode()
        if self._bytes_a.take(a).tobytes() != whole or self._bytes_b.take(b).tobytes() != whole:
            same = lambda ids, table, part: table.take(ids).tobytes() == part.encode()
            each_a, each_b = (np.split(ids, np.cumsum(sizes)[:-1]) for ids, sizes in ((a, sizes_a), (b, sizes_b)))
            good = np.array([same(x, self._bytes_a, part) and same(y, self._bytes_b, part) for x, y, part in zip(each_a, each_b, parts, strict=True)])
            (a, sizes_a), (b, sizes_b) = ((ids[np.repeat(good, sizes)], sizes * good) for ids, sizes in ((a, sizes_a), (b, sizes_b)))
        stops_a, stops_b = groups(np.cumsum(self._bytes_a.sizes(a)), np.cumsum(self._bytes_b.sizes(b)))
        group, pairs, times = links(a, b, stops_a, stops_b)
        owner = np.repeat(np.arange(len(parts)), sizes_a)[stops_a - 1]
        per_part = lambda of, values=None: np.bincount(of, values, len(parts)).astype(np.int64)
        counts = np.stack([sizes_a, sizes_b, per_part(owner), per_part(owner[group], times), good], axis=1)
        self._counts.add(counts.ravel(), np.full(len(parts), counts.shape[1]))
        self._pairs.add(pairs, per_part(owner[group]))
        self._times.add(times, per_part(owner[group]))
        marks_a, marks_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        marks_a[stops_a - 1], marks_b[stops_b - 1] = 1, 2
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(np.concatenate([[0], stops_b])[:-1], np.diff(stops_a, prepend=0))] = a + marks_a * self._size
        written[np.arange(len(b)) + np.repeat(stops_a, np.diff(stops_b, prepend=0))] = b + marks_b * self._size
        self._texts.add(self._written.take(written), per_part(np.repeat(np.arange(len(parts)), sizes_a + sizes_b), self._written.sizes(written)))
        return len(pairs)

    def texts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]]:
        """For about a megabyte of texts, each with a space before it, at a time: their counts and digests, and (text, pair, times) of what is linked in each."""
        for data, offsets in text_chunks(texts):
            parts, bounds = self._memory.numbers(data, offsets)
            counts = np.add.reduceat(self._counts.take(parts).reshape(-1, 5), bounds[:-1], axis=0)
            good = (counts[:, 4] == np.diff(bounds)) & (np.diff(offsets) > 1)
            counts[~good] = 0
            ends = np.concatenate([[0], np.cumsum(self._texts.sizes(parts))])[bounds].tolist()
            written = memoryview(self._texts.take(parts))
            digests = [sha256(written[a : b - 1]).hexdigest() if use else "" for use, a, b in zip(good.tolist(), ends, ends[1:], strict=False)]
            owner = np.repeat(np.arange(len(good)), np.diff(bounds))
            parts, owner = parts[good[owner]], owner[good[owner]]
            keys = np.repeat(owner, self._pairs.sizes(parts))
            pairs, places = np.unique(self._pairs.take(parts), return_inverse=True)
            keys, at = np.unique(keys * max(len(pairs), 1) + places, return_inverse=True)
            times = np.bincount(at, self._times.take(parts), len(keys)).astype(np.int64)
            owner, places = np.divmod(keys, max(len(pairs), 1))
            yield counts[:, :4], digests, owner, pairs[places], times


@lru_cache(maxsize=1)
def aligner(model_a: bytes, model_b: bytes) -> Aligner:
    """One aligner per worker process, which remembers parts from task to task."""
    return Aligner(model_a, model_b)


def _block(chunks: tuple) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, dict[str, bytes]]:
    """Counts and digests of a block's texts, its distinct pairs, how many texts hold each, and what each text links."""
    firsts = np.cumsum([0, *(len(c[0]) for c in chunks)])
    owner = np.concatenate([c[2] + first for c, first in zip(chunks, firsts, strict=False)])
    names, places = np.unique(np.concatenate([c[3] for c in chunks]), return_inverse=True)
    times = np.concatenate([c[4] for c in chunks])
    found = {"places": planes(places), "times": planes(times)}
    found["bounds"] = np.searchsorted(owner, np.arange(firsts[-1] + 1)).astype(np.int64).tobytes()
    return np.concatenate([c[0] for c in chunks]), [d for c in chunks for d in c[1]], names, np.bincount(places, minlength=len(names)), found


_BLOCK = "block long, pairs array<long>, documents array<long>, places binary, times binary, bounds binary"
_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def aligned(docs: DataFrame, model_a: bytes, model_b: bytes) -> DataFrame:
    """``docs`` without ``text``, with the tokens, groups and links of each text, and how common its links are.

    A text is read with a space before it. ``groups_sha256`` is the SHA-256 of its groups,
    written ``a1,a2|b1;a3|b2,b3``. A pair's count is the number of documents that link
    it; ``count_sum`` adds up the counts of a text's links, and ``n_best`` counts those
    links whose count is the highest of their A token. A text that is null or empty,
    or that a tokenizer doesn't give back byte for byte, has no tokens: zeros and an empty
    digest. Rows are kept one for one, repeated ones count each; existing columns with
    these names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model_a, model_b))
    kept = [c for c in docs.columns if c != "text" and c.lower() not in _NEW]
    doc = F.struct(*(F.col(f"`{c}`") for c in kept)) if kept else F.lit(None).cast("struct<none: int>")
    rows = docs.select(F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"), doc.alias("doc"), F.monotonically_increasing_id().alias("row"))
    doc_kind = rows.schema["doc"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(*shared.value)
        for batch in batches:
            first = 0
            for chunks in batched(model.texts(batch.column("text")), BLOCK_CHUNKS):
                counts, digests, pairs, documents, links = _block(chunks)
                found = pa.StructArray.from_arrays(
                    [batch.column("doc").slice(first, len(counts)), *(pa.array(c) for c in counts.T), pa.array(digests)],
                    ["doc", *_NEW[:5]],
                )
                row = {"block": pa.array([batch.column("row")[first].as_py()]), "pairs": pa.array([pairs]), "documents": pa.array([documents])}
                row |= {name: pa.array([value], pa.binary()) for name, value in links.items()}
                row["docs"] = pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), found)
                yield pa.RecordBatch.from_pydict(row)
                first += len(counts)

    stored = materialize(spark, rows.mapInArrow(blocks, f"{_BLOCK}, docs array<struct<doc: {doc_kind}, {_COUNTS.replace(' ', ': ').replace(',:', ',')}>>"), "aligned")
    asked = stored.select("block", F.inline(F.arrays_zip("pairs", "documents")))
    counts = materialize(spark, asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("n")), "pair-counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("highest"))
    rated = counts.withColumn("a", F.shiftright("pair", 32)).join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    answers = asked.select("block", F.col("pairs").alias("pair")).join(rated, "pair")

    def rated_texts(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("pair")
        places = from_planes(block["places"][0].as_py())
        bounds = np.frombuffer(block["bounds"][0].as_py(), np.int64)
        times = from_planes(block["times"][0].as_py())
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
        texts = block["docs"].combine_chunks().flatten()
        n, best = (found[name].to_numpy().astype(np.int64)[places] for name in ("n", "best"))
        return pa.table([*texts.flatten(), sums(best * times), sums(n * times)], ["doc", *_NEW])

    kind = f"doc {doc_kind}, {_COUNTS}, n_best long, count_sum long"
    texts = stored.select(F.col("block").alias("own"), "places", "times", "bounds", "docs").groupBy("own")
    return texts.cogroup(answers.groupBy("block")).applyInArrow(rated_texts, kind).select(*(F.col(f"doc.`{c}`") for c in kept), *_NEW)
