"""Mixing a corpus to target domain weights with soft membership, with SQL functions alone.

A naive Bayes classifier over hashed words, fitted on labelled documents, gives
each document's probability for every domain. Projected gradient descent then
fits a nonnegative rate per document so that the expected words of each domain
match the targets.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.hashing import bucket, total
from wakeline.llm.sqltext import let, words
from wakeline.sources.stage import materialize

BUCKETS = 1 << 12
#: Rounds after which the rates so far are stored, so that their expression stays short.
STORED_ROUNDS = 20
TOLERANCE = 1e-6


@dataclass(frozen=True)
class DomainModel:
    """Log prior and per bucket log probability of each domain."""

    domains: list[str]
    prior: list[float]
    weights: list[list[float]]


def _buckets(text: str) -> Column:
    return F.transform(words(F.lower(text)), lambda w: bucket(BUCKETS, w))


def fit_domains(labelled: DataFrame, domains: list[str]) -> DomainModel:
    """A domain model from (text, label); rows with other or null labels are left out.

    A domain without labelled words is as likely as any other and prefers no word.
    """
    known = labelled.where(F.col("label").isin(domains)).select("label", F.explode(_buckets("text")).alias("bucket"))
    counts = {(r.label, r.bucket): r["count"] for r in known.groupBy("label", "bucket").count().collect()}
    sizes = {d: sum(n for (label, _), n in counts.items() if label == d) for d in domains}
    everything = sum(sizes.values()) + len(domains)
    return DomainModel(
        domains,
        [math.log((sizes[d] + 1) / everything) for d in domains],
        [[math.log((counts.get((d, b), 0) + 1) / (sizes[d] + BUCKETS)) for b in range(BUCKETS)] for d in domains],
    )


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Adds ``n_words`` and ``domains``, the probability of each domain in the model's order.

    A text without words gets the prior. Existing columns of those names are replaced.
    """
    def posterior(found: Column) -> Column:
        logs = F.array(*(F.lit(p) + total(found, w) for p, w in zip(model.prior, model.weights, strict=True)))
        shares = let(logs, lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))
        normal = let(shares, lambda x: F.transform(x, lambda v: v / F.aggregate(x, F.lit(0.0), lambda a, b: a + b)))
        return F.struct(F.size(found).cast("long").alias("n_words"), normal.alias("domains"))

    judged = docs.select(F.struct("*").alias("doc"), let(_buckets("text"), posterior).alias("judged"))
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("n_words", "domains")]
    return judged.select(*kept, "judged.n_words", "judged.domains")


def fit_rates(judged: DataFrame, targets: list[float]) -> DataFrame:
    """Adds ``rate``: how often each document enters the mix.

    The sum over documents of rate x words x domain probability is to be each
    domain's target share of all words. Every round sums it up over all documents
    and moves each rate against the misses of the domains it may belong to; rates
    stay at 0 or more. It ends when no domain misses by more than a millionth of
    all words, or when a round no longer brings the sums closer: then no rates meet
    the targets, the closest ones are returned, and a warning says which shares they
    reach. A domain that no document can belong to is left out. An existing
    ``rate`` is replaced. ``judged`` is read in every round, so pass a stored table.
    """
    share = [F.col("domains")[i] * F.col("n_words") for i in range(len(targets))]
    judged = judged.withColumn("rate", F.lit(1.0))
    rate, rounds, before = F.col("rate"), 0, math.inf
    sums = judged.agg(*(F.sum(s).alias(f"d{i}") for i, s in enumerate(share))).first()
    have = [float(v or 0) for v in sums]
    wanted = [t / (sum(targets) or 1) * sum(have) for t in targets]
    now = have
    while True:
        miss = [(n - w) / h if h > 0 else 0.0 for n, w, h in zip(now, wanted, have, strict=True)]
        if max((abs(m) * h for m, h in zip(miss, have, strict=True)), default=0) <= TOLERANCE * sum(have):
            break
        far = sum(m * m * h for m, h in zip(miss, have, strict=True))
        if far >= before * (1 - 1e-6):
            warnings.warn(f"No rates reach the target words {wanted}; the closest give {now}", stacklevel=2)
            break
        rounds, before = rounds + 1, far
        if rounds % STORED_ROUNDS == 0:
            judged, rate = materialize(judged.sparkSession, judged.withColumn("rate", rate), "rates"), F.col("rate")
        step = sum((F.col("domains")[i] * m for i, m in enumerate(miss)), F.lit(0.0))
        rate = F.greatest(rate - step, F.lit(0.0))
        now = [float(v or 0) for v in judged.agg(*(F.sum(rate * s) for s in share)).first()]
    return judged.withColumn("rate", rate)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], columns: list[str] | None = None) -> DataFrame:
    """Documents with ``n_words``, ``domains``, ``rate`` and ``copies`` for a mix with the target word shares.

    ``copies`` is the rate made whole: rounded up for as large a part of the
    documents as its fraction says, chosen by a hash of ``doc_id``. Every
    document keeps its row, whatever its rate; with ``columns``, only those of
    its columns. Null and empty texts have no words and weigh nothing. Existing
    columns with the names of new ones are replaced.
    """
    model = fit_domains(labelled, list(targets))
    new = ("n_words", "domains", "rate", "copies")
    kept = [c for c in columns or docs.columns if c.lower() not in new]
    judged = domain_posteriors(docs, model).select(*(F.col(f"`{c}`") for c in kept), "n_words", "domains")
    rated = fit_rates(materialize(docs.sparkSession, judged, "judged"), list(targets.values()))
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return rated.withColumn("copies", (F.floor("rate") + (luck < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
