"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A ``WordTable`` says which bytes make up words. Texts are handled as UTF-8, so
a letter outside ASCII is a run of bytes of 0x80 and more. A word's hash is a
polynomial over its bytes modulo 2**64, mixed at the end; equal words have equal
hashes anywhere on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACES = bytes([0x20, *range(0x09, 0x0E)])


@dataclass(frozen=True)
class WordTable:
    """For each byte, its value inside a word (0: none) and its kind; a word is a run of one kind."""

    value: np.ndarray
    kind: np.ndarray


def word_table(separators: bytes = _SPACES, symbols: bytes = b"", lower: bool = True) -> WordTable:
    """Words between ``separators``; runs of ``symbols`` count as words of their own."""
    value = np.arange(1, 257, dtype=np.uint64)
    if lower:
        value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
    kind = np.ones(256, np.uint8)
    kind[list(symbols)] = 2
    value[list(separators)] = 0
    kind[list(separators)] = 0
    return WordTable(value, kind)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts: text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value given for each word."""
        out = np.zeros((len(self.counts), *values.shape[1:]), values.dtype)
        filled = self.counts > 0
        if filled.any():
            out[filled] = np.add.reduceat(values, self.bounds[:-1][filled], axis=0)
        return out


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of consecutive texts and their bounds, about a megabyte at a time (a longer text comes alone); a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = offsets[first : last + 1]
        yield data[part[0] : part[-1]], part - part[0]
        first = last


def word_chunks(texts: pa.Array, table: WordTable, prefix: int | None = None) -> Iterator[Words]:
    """Words of all texts, in order, chunk by chunk.

    A null text has no words. With ``prefix``, only the first so many bytes of
    each word enter its hash.
    """
    for data, offsets in text_chunks(texts):
        yield _words(data, offsets, table, prefix)


def run_starts(data: np.ndarray, offsets: np.ndarray, table: WordTable) -> np.ndarray:
    """Where words begin; none goes on into the next text."""
    kind = table.kind[data]
    begins = np.empty(len(data), bool)
    begins[:1] = True
    np.not_equal(kind[1:], kind[:-1], out=begins[1:])
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    begins &= kind > 0
    return np.flatnonzero(begins)


def run_hashes(value: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the values from each start up to the next; zeros at the end of a run don't count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(1 << max(20, int(len(value) - 1).bit_length()))
    return mixed(np.add.reduceat(value * power[: len(value)], starts) * inverse[starts])


def _words(data: np.ndarray, offsets: np.ndarray, table: WordTable, prefix: int | None) -> Words:
    starts = run_starts(data, offsets, table)
    value = table.value[data]
    if prefix:
        origin = np.concatenate([[0], starts])
        place = np.arange(len(data)) - np.repeat(origin, np.diff(origin, append=len(data)))
        value[place >= prefix] = 0
    return Words(run_hashes(value, starts), np.searchsorted(starts, offsets))
