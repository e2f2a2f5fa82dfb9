"""Packing tokenised documents into as few training sequences of one length as possible.

Documents longer than a sequence are cut, shorter ones stay whole. Pieces of full
length are sequences already. The rest is dealt at random to groups of bounded
size, each packed by one task: best fit, longest piece first, then a local search that
takes the fullest open sequence and moves a piece in, or swaps one or two of its
pieces for a longer one, so that the gap closes at the cost of emptier sequences. Each
step increases the sum of squared fills, until sequences at the end are empty. A group
wastes about one sequence, whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.parts import ByteLevelTokenizer, Lists, PartMemory
from wakeline.llm.texts import text_chunks
from wakeline.sources.stage import materialize

SEQUENCE_TOKENS = 2048
#: Pieces that one task packs, on average.
GROUP_PIECES = 20_000
#: Follows each document.
END = 0
_PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
_NEW = ("piece", "start", "length", "ids_crc32", "sequence_id", "offset")


class TextTokenizer:
    """Ids of texts under a byte-level BPE, without special tokens; ``model`` is the content of its JSON file."""

    def __init__(self, model: bytes) -> None:
        self._model = ByteLevelTokenizer(model)
        self._forget()
        self._memory = PartMemory(self._learn, self._forget)

    def _forget(self) -> None:
        self._ids = Lists(np.uint32)

    def _learn(self, parts: list[str]) -> int:
        ids, sizes = self._model.encode(parts)
        self._ids.add(ids, sizes)
        return len(ids)

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text and an end."""
        for data, offsets in text_chunks(texts):
            parts, bounds = self._memory.numbers(data, offsets)
            ends = np.concatenate([[0], np.cumsum(self._ids.sizes(parts))])[bounds]
            yield from np.split(np.insert(self._ids.take(parts), ends[1:], END), ends[1:-1] + np.arange(1, len(ends) - 1))


@lru_cache(maxsize=1)
def text_tokenizer(model: bytes) -> TextTokenizer:
    """One tokenizer per worker process, which remembers parts from task to task."""
    return TextTokenizer(model)


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int, int, int]]:
    """Number, start, length and CRC-32 of a document's pieces; all but the first have ``size`` tokens if it is longer than that."""
    ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
    starts = [0, *ends[:-1]]
    return [(i, a, b - a, crc32(ids[a:b].astype("<u4").tobytes())) for i, (a, b) in enumerate(zip(starts, ends, strict=True))]


class Bins:
    """Sequences under construction, as the lengths of the pieces in each; equal lengths are interchangeable."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.pieces: list[list[int]] = []
        self.free: list[int] = []

    def best_fit(self, lengths: list[int]) -> None:
        """Puts each piece, longest first, where it leaves the smallest gap."""
        by_gap, gaps = defaultdict(list), 0
        for length in sorted(lengths, reverse=True):
            fitting = gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                number = by_gap[gap].pop()
                if not by_gap[gap]:
                    gaps ^= 1 << gap
                self.pieces[number].append(length)
            else:
                gap, number = self.size, len(self.pieces)
                self.pieces.append([length])
                self.free.append(gap)
            self.free[number] = gap = gap - length
            if gap:
                by_gap[gap].append(number)
                gaps |= 1 << gap

    def search(self) -> bool:
        """Fills open sequences from emptier ones, the fullest first; whether any became empty."""
        open_ = [(gap, number) for number, gap in enumerate(self.free) if 0 < gap < self.size]
        holders: dict[int, Counter[int]] = defaultdict(Counter)
        held = 0
        for _, number in open_:
            for length in self.pieces[number]:
                holders[length][number] += 1
                held |= 1 << length

        def take(number: int, length: int) -> None:
            nonlocal held
            at = holders[length]
            at[number] -= 1
            if not at[number]:
                del at[number]
                if not at:
                    held ^= 1 << length

        emptied = False
        heapify(open_)
        while open_:
            gap, number = heappop(open_)
            if gap != self.free[number] or gap == self.size:
                continue
            own = self.pieces[number]
            for length in own:
                take(number, length)
            while self.free[number]:
                given, taken = self._exchange(own, self.free[number], held)
                if not taken:
                    break
                other = next(iter(holders[taken]))
                take(other, taken)
                self.pieces[other].remove(taken)
                own.append(taken)
                for length in given:
                    own.remove(length)
                    self.pieces[other].append(length)
                    holders[length][other] += 1
                    held |= 1 << length
                gain = taken - sum(given)
                self.free[number] -= gain
                self.free[other] += gain
                emptied |= self.free[other] == self.size
                heappush(open_, (self.free[other], other))
        return emptied

    @staticmethod
    def _exchange(own: list[int], gap: int, held: int) -> tuple[tuple[int, ...], int]:
        """What to give (none, one or two pieces) for which longer piece of another sequence, to close most of the gap."""
        best, gain = ((), 0), 0
        lengths = sorted(set(own))
        counts = Counter(own)
        pairs = ((a, b) for i, a in enumerate(lengths) for b in lengths[i:] if a != b or counts[a] > 1)
        for given in ((), *((a,) for a in lengths), *pairs):
            total = sum(given)
            longer = (held >> (total + 1)) & ((1 << gap) - 1)
            if longer.bit_length() > gain:
                gain = longer.bit_length()
                best = (given, total + gain)
                if gain == gap:
                    break
        return best


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece."""
    bins = Bins(size)
    bins.best_fit(lengths.tolist())
    while bins.search():
        pass
    filled = [pieces for pieces in bins.pieces if pieces]
    counts = np.fromiter(map(len, filled), np.int64, len(filled))
    packed = np.fromiter((length for pieces in filled for length in pieces), np.int64, len(lengths))
    ends = np.cumsum(packed)
    firsts = np.cumsum(counts) - counts
    offsets = ends - packed - np.repeat((ends - packed)[firsts], counts)
    order, places = np.argsort(lengths, kind="stable"), np.argsort(packed, kind="stable")
    sequences, at = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sequences[order], at[order] = np.repeat(np.arange(len(filled)), counts)[places], offsets[places]
    return sequences, at


def packed(docs: DataFrame, tokenizer: bytes, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``docs`` without ``text``, a row for each piece, with its place in a sequence of at most ``size`` tokens.

    ``tokenizer`` is the content of a byte-level BPE's JSON file. A document is its
    tokens and one end (id 0), so a null or empty text is one piece of one token. Repeated
    rows are packed each on their own. Pieces of a sequence follow each other
    without gaps. Existing columns with the new names are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf(_PIECES)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = text_tokenizer(shared.value)
        for texts in batches:
            found = [cut(ids, size) for ids in model.ids(texts)]
            columns = zip(*(piece for of in found for piece in of), strict=True) if found else ([], [], [], [])
            kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
            rows = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(of) for of in found])]), pa.int32()), rows)

    kept = [c for c in docs.columns if c != "text" and c.lower() not in _NEW]
    doc = F.struct(*(F.col(f"`{c}`") for c in kept)) if kept else F.lit(None).cast("struct<none: int>")
    cut_up = docs.select(doc.alias("doc"), pieces("text").alias("pieces")).select("doc", F.inline("pieces"))
    stored = materialize(spark, cut_up.withColumn("row", F.monotonically_increasing_id()), "pieces")
    whole, rest = stored.where(F.col("length") == size), stored.where(F.col("length") < size)
    groups = rest.count() // group_pieces + 1

    def pack_group(group: pa.Table) -> pa.Table:
        sequences, offsets = pack_lengths(group["length"].to_numpy(), size)
        number = group["group"][0].as_py() << 32
        return group.drop(["row", "group"]).append_column("sequence_id", pa.array(sequences + number)).append_column("offset", pa.array(offsets))

    kind = f"doc {stored.schema['doc'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = rest.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    full = whole.withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}).drop("row")
    found = full.unionByName(dealt.groupBy("group").applyInArrow(pack_group, kind))
    return found.select(*(F.col(f"doc.`{c}`") for c in kept), *_NEW)
