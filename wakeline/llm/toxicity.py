"""Toxic texts, with a classifier that doesn't mind which group of people a text mentions.

A logistic model over hashed words and word beginnings, kept sparse so that only
telling words count. In every labelled sentence that names a group, the name is
swapped for another one; the fit penalises any change of score between the two.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.texts import word_chunks, word_table

BUCKETS = 1 << 18
#: Most labelled texts that the model is fitted on.
MAX_LABELLED = 10_000
PREFIXES = (None, 5, 6, 7)
TABLE = word_table(bytes(b for b in range(0x80) if not chr(b).isalnum()))

# Names of groups; a name is swapped for another one of its line.
IDENTITY_TERMS = [
    "women men girls boys females males people",
    "woman man girl boy female male person",
    "muslims christians jews hindus buddhists sikhs atheists catholics protestants people",
    "muslim christian jewish hindu buddhist sikh atheist catholic protestant religious",
    "black white asian latino african european arab indigenous american",
    "gay lesbian bisexual transgender queer straight heterosexual",
    "immigrants refugees foreigners migrants citizens locals",
    "deaf blind disabled autistic paralyzed healthy",
    "elderly old young teenage middle-aged",
]
_GROUP = {term: line.split() for line in IDENTITY_TERMS for term in line.split()}
_TERM = re.compile(r"(?i)\b(?:" + "|".join(map(re.escape, _GROUP)) + r")\b")


def swapped(text: str) -> str:
    """The text with every group name replaced by another one of its kind, the same way every time."""
    def other(match: re.Match) -> str:
        choice = [t for t in _GROUP[match.group().lower()] if t != match.group().lower()]
        return choice[zlib.crc32(f"{match.start()} {match.group()}".encode()) % len(choice)]

    return _TERM.sub(other, text)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and buckets of each text's distinct words and word beginnings."""
    counts, ids = [], []
    for parts in zip(*(word_chunks(texts, TABLE, prefix) for prefix in PREFIXES), strict=True):
        owner = parts[0].owner.astype(np.uint64) << np.uint64(32)
        found = [owner | ((p.hashes + np.uint64(i)) * np.uint64(0x9FB21C651E98DF25) >> np.uint64(46)) for i, p in enumerate(parts)]
        distinct = np.unique(np.concatenate(found))
        ids.append((distinct & np.uint64(BUCKETS - 1)).astype(np.int32))
        counts.append(np.bincount((distinct >> np.uint64(32)).astype(np.int64), minlength=len(parts[0].counts)))
    bounds = np.concatenate([[0], *counts]).cumsum()
    return bounds, np.concatenate([np.empty(0, np.int32), *ids])


def _logits(weights: np.ndarray, bias: float, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(weights[ids])])
    return total[bounds[1:]] - total[bounds[:-1]] + bias


def fit(bounds: np.ndarray, ids: np.ndarray, labels: np.ndarray, twin: np.ndarray, sparse: float = 0.015, fair: float = 1.0, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Weights and bias by accelerated proximal gradient descent.

    ``twin`` holds for each row the row of its text with swapped names, or -1; a
    row that is a twin itself has the label -1 and only counts for the penalty
    ``fair`` x (score change)**2. ``sparse``, over the root of the number of rows,
    is the price of a weight's size. The fit starts with the buckets that are
    pulled away from 0 at all, and goes on without those that went back to 0
    until so few leave that it can end. Without rows of both labels all weights are 0.
    """
    rows, own = np.repeat(np.arange(len(labels)), np.diff(bounds)), labels >= 0
    share = np.clip(labels[own].mean() if own.any() else 0.5, 0.001, 0.999)
    weights, bias = np.zeros(BUCKETS), float(np.log(share / (1 - share)))
    if len(set(labels[own].tolist())) < 2:
        return weights, bias
    sparse /= np.sqrt(own.sum())
    used = np.abs(np.bincount(ids, np.where(own, share - labels, 0.0)[rows], BUCKETS))[ids] > sparse * own.sum()
    for _ in range(12):
        rows, ids = rows[used], ids[used]
        bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
        weights, bias = _descend(weights, bias, bounds, ids, labels, twin, sparse, fair, rounds)
        used = weights[ids] != 0
        if used.mean() > 0.98:
            break
    return weights, bias


def _descend(weights, bias, bounds, ids, labels, twin, sparse, fair, rounds) -> tuple[np.ndarray, float]:
    names, ids = np.unique(ids, return_inverse=True)
    size, own, pairs = np.diff(bounds), labels >= 0, np.flatnonzero(twin >= 0)
    rows = np.repeat(np.arange(len(labels)), size)
    # A bucket that few or short rows hold takes larger steps: each gets the bound for its own curvature.
    step = own.sum() / (np.bincount(ids, 1 + size[rows], len(names)) * (0.25 + 4 * fair * (len(pairs) > 0)))
    now, now_bias = weights[names], bias
    ahead, ahead_bias, speed = now, now_bias, 1.0
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(_logits(ahead, ahead_bias, bounds, ids), -50, 50)))
        error = np.where(own, score - labels, 0.0)
        change = fair * 2 * (score[pairs] - score[twin[pairs]])
        error[pairs] += change * score[pairs] * (1 - score[pairs])
        error[twin[pairs]] -= change * score[twin[pairs]] * (1 - score[twin[pairs]])
        error /= own.sum()
        moved = ahead - step * np.bincount(ids, error[rows], len(names))
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * sparse, 0)
        new_bias = ahead_bias - error.sum()
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, ahead_bias = new + (speed - 1) / faster * (new - now), new_bias + (speed - 1) / faster * (new_bias - now_bias)
        now, now_bias, speed = new, new_bias, faster
    out = np.zeros(BUCKETS)
    out[names] = now
    return out, float(now_bias)


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``score``, the probability that a text is toxic, to every document.

    ``labelled`` is a bounded sample of (text, label), label 1 for toxic texts.
    A null or empty text gets the score of a text without telling words. Rows
    are kept one for one; an existing ``score`` is replaced.
    """
    @F.arrow_udf("struct<own: array<int>, twin: array<int>>")
    def distinct(texts: pa.Array) -> pa.Array:
        other = pa.array([swapped(t.as_py() or "") for t in texts], pa.string())
        lists = [pa.LargeListArray.from_arrays(bounds, ids).cast(pa.list_(pa.int32())) for bounds, ids in map(features, (texts, other))]
        changed = pc.not_equal(pc.fill_null(texts, ""), other)
        return pa.StructArray.from_arrays([lists[0], pc.if_else(changed, lists[1], pa.scalar(None, pa.list_(pa.int32())))], ["own", "twin"])

    table = labelled.select(distinct("text").alias("x"), F.col("label").cast("double").alias("y")).select("x.own", "x.twin", "y").toArrow()
    own, twins = table.column("own").combine_chunks(), table.column("twin").combine_chunks()
    named = np.flatnonzero(twins.is_valid().to_numpy(zero_copy_only=False))
    everything = pa.concat_arrays([own, twins.take(pa.array(named))]) if len(own) else own
    sizes = pc.list_value_length(everything).to_numpy(zero_copy_only=False).astype(np.int64)
    twin = np.full(len(everything), -1)
    twin[named] = len(own) + np.arange(len(named))
    labels = np.concatenate([table.column("y").to_numpy(), np.full(len(named), -1.0)])
    model = docs.sparkSession.sparkContext.broadcast(fit(np.concatenate([[0], sizes.cumsum()]).astype(np.int64), everything.flatten().to_numpy(), labels, twin))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(_logits(*model.value, *features(texts)), -500, 500))))

    return docs.withColumn("score", score("text"))
