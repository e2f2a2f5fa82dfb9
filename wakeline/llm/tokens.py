"""Exact token counts of every prefix of a text, for a SentencePiece BPE model.

No piece of the vocabulary goes on after a letter into a space, or holds a line
break. So a text falls into parts that are tokenised on their own, and the count
at the end of each part is the count before it plus the part's own. Inside a part,
the count of a prefix is that of a shorter prefix plus its last token. From these
counts follow the tokens of any prefix, and the longest prefix within a budget.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

TOKEN_LIMIT = 4096
#: Parts whose counts a task remembers.
REMEMBERED = 400_000
_PART = re.compile(r"\n| +[^ \n]*|[^ \n]+")
_SPACE = "▁"


class PrefixCounter:
    """Counts the tokens of prefixes. ``model`` is the content of a SentencePiece model file."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        crossing = [p.piece for p in proto.pieces if _SPACE in p.piece.lstrip(_SPACE) or "\n" in p.piece]
        normal = proto.normalizer_spec
        if crossing or normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model changes texts before it splits them, or has pieces that cross words")
        self._model = SentencePieceProcessor(model_proto=model)
        self._known = {"\n": 1, " ": 1}
        self._tokens: dict[str, list[int]] = {}
        self._pieces = {p.piece.replace(_SPACE, " ") for p in proto.pieces if p.type == p.NORMAL}
        self._longest = max(map(len, self._pieces))

    def _learn(self, parts: set[str]) -> None:
        """Counts new parts. The model puts a space before what it is given; a line break keeps it off a part without one."""
        if len(self._known) > REMEMBERED:
            self._known = {"\n": 1, " ": 1}
        new = [p for p in parts if p not in self._known]
        found = self._model.encode([p[1:] if p[0] == " " else "\n" + p for p in new], num_threads=1) if new else []
        self._known.update((p, len(ids) - 2 * (p[0] != " ")) for p, ids in zip(new, found, strict=True))

    def _split(self, text: str) -> tuple[list[str], list[int]]:
        """The parts of a text after its leading space, and their counts."""
        parts = _PART.findall(" " + text) if text else []
        try:
            return parts, [self._known[p] for p in parts]
        except KeyError:
            self._learn(set(parts))
            return parts, [self._known[p] for p in parts]

    def running(self, text: str) -> tuple[list[int], list[int]]:
        """Where each part ends, in characters, and the tokens up to there."""
        parts, counts = self._split(text)
        return list(accumulate(map(len, parts), initial=-1))[1:], list(accumulate(counts))

    def count(self, text: str) -> int:
        return sum(self._split(text)[1])

    def _ids(self, text: str) -> list[int]:
        """Token ids of a text inside a part."""
        if text not in self._tokens:
            if len(self._tokens) > REMEMBERED:
                self._tokens = {}
            self._tokens[text] = self._model.encode("\n" + text)[2:]
        return self._tokens[text]

    def inside(self, part: str) -> list[int]:
        """The tokens of every prefix of a part, from none to all of it.

        Of the pieces that a prefix ends in, its last token is the one that does
        not merge with the last token of what stands before it.
        """
        part, last, counts = part.replace(_SPACE, " "), [""], [0]
        for end in range(1, len(part) + 1):
            for start in range(end - 1, max(end - self._longest, 0) - 1, -1):
                piece, before = part[start:end], last[start]
                if (piece in self._pieces or end - start == 1) and self._ids(before + piece) == self._ids(before) + self._ids(piece):
                    break
            last.append(piece)
            counts.append(counts[start] + len(self._ids(piece)))
        return counts

    def count_prefix(self, text: str, chars: int, running: tuple[list[int], list[int]]) -> int:
        """Tokens of the first ``chars`` characters, from the running counts of the whole text."""
        ends, counts = running
        chars = min(chars, len(text))
        if chars <= 0:
            return 0
        whole = bisect_right(ends, chars)
        start = ends[whole - 1] if whole else -1
        return (counts[whole - 1] if whole else 0) + self.inside((" " + text)[start + 1 : chars + 1])[-1]

    def longest_prefix(self, text: str, limit: int, running: tuple[list[int], list[int]]) -> int:
        """Most characters from the start whose tokens are within ``limit``."""
        ends, counts = running
        if not counts or counts[-1] <= limit:
            return len(text)
        whole = bisect_right(counts, limit)
        start, left = (ends[whole - 1], limit - counts[whole - 1]) if whole else (-1, limit)
        counts = self.inside((" " + text)[start + 1 : ends[whole] + 1])
        return max(start + max(n for n, count in enumerate(counts) if count <= left), 0)


def token_counts(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Adds ``n_tokens`` and ``limit_chars``, the longest prefix within ``limit`` tokens, in characters.

    ``model`` is the content of the model file. A null or empty text has no
    tokens. Rows are kept one for one; existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("n_tokens", pa.int64()), ("limit_chars", pa.int64())])

    @F.arrow_udf("struct<n_tokens: long, limit_chars: long>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(shared.value)
        for texts in batches:
            out = []
            for text in texts:
                text = text.as_py() or ""
                total, fits = counter.count(text), len(text)
                if total > limit:
                    fits = counter.longest_prefix(text, limit, counter.running(text))
                out.append((total, fits))
            totals = np.array(out, np.int64).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(totals[:, 0]), pa.array(totals[:, 1])], fields=list(kind))

    found = docs.select(F.struct("*").alias("doc"), counted("text").alias("of"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("n_tokens", "limit_chars")]
    return found.select(*kept, "of.n_tokens", "of.limit_chars")
