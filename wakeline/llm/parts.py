"""Texts cut into parts that tokenizers treat on their own, each distinct part handled once.

A part is a run of spaces or line breaks and what follows up to the next one. The
tokenizers this serves never join text across such a place, so what is known of the
parts, put one after another, is known of the text. A task meets the same parts
again and again; it tokenises each once and looks the rest up by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
from tokenizers import Tokenizer

from wakeline.llm.texts import run_hashes

#: Distinct parts, and values of each list kept for them, that a task remembers.
REMEMBERED, REMEMBERED_VALUES = 1_500_000, 12_000_000
#: New parts tokenised at once.
LEARNED_AT_ONCE = 4096
TOKENISED_TOGETHER = 100
#: Last two bytes of the characters outside ASCII that count as white space (and of some that don't, which does no harm).
_SPACES = np.array(
    [0xC285, 0xC2A0, 0x9A80, 0x80A8, 0x80A9, 0x80AF, 0x819F, *range(0x8080, 0x808B)], np.uint16
)


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where parts begin in the bytes of consecutive texts: at each text, and at a space or line break after anything but white space."""
    begins = np.zeros(len(data), bool)
    at = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
    before = data[at - 1]
    at = at[before > 0x20]
    wide = data[at - 1] >= 0x80
    if wide.any():
        ends = at[wide]
        codes = (data[ends - 2].astype(np.uint16) << 8) | data[ends - 1]
        begins[ends[~np.isin(codes, _SPACES)]] = True
    begins[at[~wide]] = True
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


class Lists:
    """Number lists of different lengths in one array; list ``i`` is looked up by its place."""

    def __init__(self, kind: type) -> None:
        self._values, self._starts, self._count = np.empty(1024, kind), np.zeros(1024, np.int64), 0

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        """Adds lists given one after another."""
        used, count = int(self._starts[self._count]), self._count + len(sizes)
        if count >= len(self._starts):
            self._starts = np.concatenate([self._starts, np.zeros(len(self._starts) // 2 + len(sizes), np.int64)])
        if used + len(values) > len(self._values):
            self._values = np.concatenate([self._values, np.empty(len(self._values) // 2 + len(values), self._values.dtype)])
        self._starts[self._count + 1 : count + 1] = used + np.cumsum(sizes)
        self._values[used : used + len(values)] = values
        self._count = count

    def sizes(self, places: np.ndarray) -> np.ndarray:
        return self._starts[places + 1] - self._starts[places]

    def take(self, places: np.ndarray) -> np.ndarray:
        """The lists at ``places``, one after another."""
        sizes = self.sizes(places)
        ends = np.cumsum(sizes)
        return self._values[np.repeat(self._starts[places] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def joined(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists one after another, and the size of each."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


class ByteLevelTokenizer:
    """Ids of parts under a byte-level BPE, without special tokens; ``model`` is the content of its JSON file."""

    def __init__(self, model: bytes) -> None:
        self._model = Tokenizer.from_buffer(model)
        self._model.encode_special_tokens = True
        #: Tokens by id, written with one letter for each byte.
        self.vocabulary = {i: token for token, i in self._model.get_vocab(with_added_tokens=False).items()}
        self._sizes = np.array([len(self.vocabulary.get(i, "")) for i in range(max(self.vocabulary) + 1)])
        if len({token for token in self.vocabulary.values() if len(token) == 1}) < 256:
            raise ValueError("the tokenizer has no token for some bytes")

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after another, and how many each has.

        Parts that fit together are tokenised as one text, which is faster, and told apart by their bytes.
        """
        texts, open_ = [[]], True
        for part in parts:
            if not open_ or part[0] not in " \n" or len(texts[-1]) == TOKENISED_TOGETHER:
                texts.append([])
            texts[-1].append(part)
            open_ = not part[-1].isspace()
        found = self._model.encode_batch_fast(["".join(text) for text in texts], add_special_tokens=False)
        ids = joined([text.ids for text in found])[0]
        ends = np.cumsum(np.fromiter((len(part.encode()) for part in parts), np.int64, len(parts)))
        return ids, np.diff(np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1, prepend=0)


class PartMemory:
    """Numbers the distinct parts of texts from 0 on, by their hashes.

    ``learn`` is given the new ones, some at a time and in order; ``forget`` is called
    when more than ``limit`` are known or what was learned takes too many values, and numbering begins again.
    """

    def __init__(self, learn: Callable[[list[str]], int], forget: Callable[[], None], limit: int = REMEMBERED) -> None:
        self._learn, self._forget, self._limit = learn, forget, limit
        self._clear()

    def _clear(self) -> None:
        self._hashes, self._numbers, self._values = np.empty(0, np.uint64), np.empty(0, np.int32), 0

    def numbers(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each part in the bytes of consecutive texts, and the bounds of the texts among the parts."""
        if len(self._hashes) > self._limit or self._values > REMEMBERED_VALUES:
            self._clear()
            self._forget()
        starts = part_starts(data, offsets)
        hashes, first, at = np.unique(run_hashes(data + np.uint64(1), starts), return_index=True, return_inverse=True)
        places = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = places < len(self._hashes)
        new[inside] = self._hashes[places[inside]] != hashes[inside]
        if new.any():
            known = len(self._hashes)
            self._hashes = np.insert(self._hashes, places[new], hashes[new])
            self._numbers = np.insert(self._numbers, places[new], np.arange(known, known + int(new.sum()), dtype=np.int32))
            begins, ends = starts[first[new]].tolist(), np.append(starts, len(data))[first[new] + 1].tolist()
            for some in batched(zip(begins, ends, strict=True), LEARNED_AT_ONCE):
                self._values += self._learn([data[a:b].tobytes().decode("utf-8", "replace") for a, b in some])
            places = np.searchsorted(self._hashes, hashes)
        return self._numbers[places][at], np.searchsorted(starts, offsets)
