"""Packing, token alignment and phrases against brute force, on small texts made up for the test."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wakeline.llm import alignment, packing, phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "and of the Maß süß zu — ñandú it's no-one x1 end. *** 2024 <|endoftext|> 数据 　   ▁x I'm".split(" ")
ROWS = [(1, None), (2, ""), (3, " "), (4, "\n\n a"), (4, "\n\n a"), (5, "a  \n b\t\tc   d"), (6, "x" * 9000), (7, "the end " * 3000)]


def texts(count):
    rng = random.Random(5)
    made = ["".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\n", "\t", ""]) for _ in range(rng.randrange(80))) for _ in range(count)]
    return ROWS + list(enumerate(made, 10))


def content(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_packed_pieces_make_up_the_documents(spark):
    model, docs, size = content("byte_bpe_50k.json"), texts(300), 100
    plain = Tokenizer.from_buffer(model)
    plain.encode_special_tokens = True
    found = packing.packed(spark.createDataFrame(docs, "doc_id long, text string"), model, size, group_pieces=200).collect()
    expected, total = collections.Counter(), 0
    for doc_id, text in docs:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        ends = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
        expected.update((doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)))
    assert expected == collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found)
    sequences = collections.defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= size
    assert len(sequences) <= total / size * 1.02 + 4


def test_search_empties_sequences_that_best_fit_leaves():
    # Best fit gives 4+4, 3+3+3, 3; swapping lengths makes 4+3+3 twice.
    bins = packing.Bins(10)
    bins.best_fit([4, 4, 3, 3, 3, 3])
    sequences, offsets = packing.pack_lengths(np.array([4, 4, 3, 3, 3, 3]), 10)
    assert (len(bins.pieces), sequences.max() + 1) == (3, 2)
    assert sorted(zip(sequences.tolist(), offsets.tolist(), strict=True))[0] == (0, 0)


def test_alignment_of_every_token(spark):
    models, docs = (content("byte_bpe_50k.json"), content("piece_bpe_32k.model")), texts(200)
    a, b = Tokenizer.from_buffer(models[0]), SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    letters = alignment.byte_values()
    names = {i: bytes(letters[c] for c in token) for token, i in a.get_vocab(False).items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    each, held = [], collections.Counter()
    for doc_id, text in docs:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a, bytes_b = [names[i] for i in ids_a], [piece(i) for i in ids_b]
        groups, i, j = [], 0, 0
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            for x in range(1, len(ids_a) + 1):
                for y in range(j + 1, len(ids_b) + 1):
                    if sum(map(len, bytes_a[i:x])) == sum(map(len, bytes_b[j:y])):
                        groups.append((ids_a[i:x], ids_b[j:y]))
                        i, j = x, y
                        break
                    if sum(map(len, bytes_a[i:x])) < sum(map(len, bytes_b[j:y])):
                        break
        else:
            ids_a, ids_b = [], []
        links = [(x, y) for of_a, of_b in groups for x in of_a for y in of_b]
        held.update(set(links))
        each.append((doc_id, ids_a, ids_b, groups, links))
    highest = collections.Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    written = lambda groups: ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
    expected = sorted(
        (doc_id, len(x), len(y), len(g), len(k), hashlib.sha256(written(g).encode()).hexdigest() if g else "", sum(held[p] == highest[p[0]] for p in k), sum(held[p] for p in k))
        for doc_id, x, y, g, k in each
    )
    assert sorted(map(tuple, alignment.aligned(spark.createDataFrame(docs, "doc_id long, text string"), *models).collect())) == expected


def test_large_groups_count_equal_pairs_once(monkeypatch):
    a, b, stops = np.array([5, 5, 7, 1]), np.array([2, 2, 3, 4]), np.array([3, 4])
    plain = alignment.links(a, b, stops, stops)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 4)
    counted = alignment.links(a, b, stops, stops)
    total = lambda found: sum((collections.Counter({(int(g), int(p)): int(n)}) for g, p, n in zip(*found, strict=True)), collections.Counter())
    assert total(plain) == total(counted) and len(counted[0]) < len(plain[0])


def test_phrases_of_each_language(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "hall", "of", "the", "é", "x-1"]
    docs = [(rng.choice(["en", None, "fr"]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n"]) for _ in range(60))) for _ in range(120)]
    docs += [("en", None), ("en", ""), ("de", "new york city hall")]
    least, listed = 12, 150
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    expected = []
    for lang, n in counts.items():
        rows, candidates = [], {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if not any(len(q) > len(p) and 100 * f >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, f in candidates.items()):
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        expected += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:listed], 1)]
    found = phrases.collocations(spark.createDataFrame(docs, "lang string, text string"), least, listed)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 150
