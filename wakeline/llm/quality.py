"""Document quality from word vectors: random indexing, pooling, and a small neural network.

Every word bucket has a fixed sparse random vector. A bucket's word vector is
the sum of its neighbours' random vectors over the whole corpus, so words used
alike get alike vectors. A document is the mean and spread of its words'
vectors; a two-layer network, fitted on labelled documents, turns that into a
probability, whose temperature is set on documents the network hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.texts import Words, word_chunks, word_table

BUCKETS = 1 << 14
DIMENSIONS = 32
NONZERO = 4
HIDDEN = 32
#: Means and standard deviations of a text's word vectors and of neighbours' likeness.
FEATURES = 2 * (DIMENSIONS + 1)
#: Word vectors are added up in so many pieces, each by one task at a time.
PIECES = 16
SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
TABLE = word_table(symbols=SYMBOLS, lower=False)


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket, the places and the signs of its random vector's entries."""
    rng = np.random.default_rng(7)
    return rng.integers(0, DIMENSIONS, (BUCKETS, NONZERO)), rng.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64)


def _neighbour_sums(texts: Iterator[pa.Array]) -> np.ndarray:
    places, signs = _random_vectors()
    sums = np.zeros(BUCKETS * DIMENSIONS)
    for batch in texts:
        for words in word_chunks(batch, TABLE):
            ids, owner = _buckets(words), words.owner
            same = owner[1:] == owner[:-1]
            left, right = ids[:-1][same], ids[1:][same]
            for word, other in ((left, right), (right, left)):
                for k in range(NONZERO):
                    sums += np.bincount(word * DIMENSIONS + places[other, k], signs[other, k], len(sums))
    return sums


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word vector of every bucket, of length 1, from all texts; a bucket without words has zeros.

    Tasks add up their own texts first, then few tasks add up the sums; the
    driver gets one table of fixed size.
    """
    schema = "piece int, sums binary"
    kind = pa.schema([("piece", pa.int32()), ("sums", pa.binary())])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _neighbour_sums(b.column(0) for b in batches).astype(np.float32).reshape(PIECES, -1)
        if sums.any():
            yield pa.record_batch([pa.array(range(PIECES), pa.int32()), pa.array([s.tobytes() for s in sums])], schema=kind)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[piece] = total.get(piece, 0) + np.frombuffer(sums, np.float32).astype(np.float64)
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([s.astype(np.float32).tobytes() for s in total.values()], pa.binary())], schema=kind)

    rows = docs.select("text").mapInArrow(partial, schema).repartition(PIECES, "piece").mapInArrow(added, schema).collect()
    vectors = np.zeros((PIECES, BUCKETS * DIMENSIONS // PIECES), np.float32)
    for row in rows:
        vectors[row.piece] = np.frombuffer(row.sums, np.float32)
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text, the mean and the standard deviation of its words' vectors and of each word's likeness to the next; zeros without words."""
    out = [np.zeros((0, FEATURES))]
    for words in word_chunks(texts, TABLE):
        values, owner = vectors[_buckets(words)], words.owner
        alike = np.zeros(len(values), np.float32)
        alike[1:] = np.einsum("ij,ij->i", values[1:], values[:-1]) * (owner[1:] == owner[:-1])
        values = np.column_stack([values, alike])
        count = np.maximum(words.counts, 1)[:, None]
        mean = words.sums(values) / count
        out.append(np.hstack([mean, np.sqrt(np.maximum(words.sums(values * values) / count - mean * mean, 0))]))
    return np.concatenate(out)


@dataclass(frozen=True)
class Network:
    """Two layers over scaled features; ``temperature`` divides the last one's output."""

    shift: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logit(features) / self.temperature)

    def logit(self, features: np.ndarray) -> np.ndarray:
        return np.tanh((features - self.shift) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_network(features: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 64, decay: float = 1e-4) -> Network:
    """Fits the network with Adam on four fifths of the rows and its temperature on the rest.

    Without rows of both labels, every text gets the share of label 1 (a half without any rows).
    """
    rng = np.random.default_rng(11)
    width = features.shape[1]
    if len(set(labels.tolist())) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))), 1.0)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    shift, scale = features[used].mean(0), features[used].std(0) + 1e-6
    x, y = (features[used] - shift) / scale, labels[used]
    weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            a = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (_sigmoid(a @ weights[2] + weights[3]) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (1 - a * a)
            grads = [x[rows].T @ back + decay * weights[0], back.sum(0), a.T @ error + decay * weights[2], np.array([error.sum()])]
            step += 1
            for i, g in enumerate(grads):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                weights[i] = weights[i] - 0.003 * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(shift, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    logits = network.logit(features[held])
    loss = lambda t: -np.log(np.maximum(np.where(labels[held] == 1, _sigmoid(logits / t), 1 - _sigmoid(logits / t)), 1e-12)).mean() if len(held) else 0
    best = min(np.geomspace(0.5, 10, 40), key=loss)
    return Network(shift, scale, weights[0], weights[1], weights[2], float(weights[3][0]), float(best))


def quality_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``score``, the probability that a text is good, to every document.

    ``labelled`` is a bounded sample of (text, label), label 1 for good texts.
    Word vectors come from all of ``docs``. Null and empty texts get the score
    that the network gives to a text without words. Rows are kept one for one;
    an existing ``score`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(word_vectors(docs))

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(pooled(texts, vectors.value).astype(np.float32)), pa.list_(pa.float32()))

    rows = labelled.select(features("text").alias("x"), F.col("label").cast("double").alias("y")).collect()
    network = context.broadcast(fit_network(np.array([r.x for r in rows]).reshape(len(rows), FEATURES), np.array([r.y for r in rows])))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.value.probability(pooled(texts, vectors.value)))

    return docs.withColumn("score", score("text"))
