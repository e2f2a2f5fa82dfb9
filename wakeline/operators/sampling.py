"""Seeded sampling that gives the same rows under any partitioning.

Every row gets a pseudo-random number from a hash of the seed and the row's
key columns, so the draw depends only on the data and the seed, never on
partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) from a 64-bit hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53)))


def seeded_sample(df: DataFrame, n: int, keys: Sequence[str], seed: int = 42) -> DataFrame:
    """A uniform sample without replacement of min(n, count) rows, fixed by the seed.

    Equivalent to "order by a seeded hash, take n", but computed so that no
    single task ever merges more than about n rows: one count fixes a
    threshold on the hash that keeps a little more than n rows, those few rows
    are ranked, and the threshold is widened in the rare case that too few
    pass. Rows are identified by ``keys``, which must be unique.
    """
    keys = list(keys)
    u = uniform(seed, *keys)
    total = df.count()
    if total <= n:
        return df
    frac = min(1.0, n / total * 1.1 + 64.0 / total)
    while True:
        cand = df.withColumn("_u", u).where(F.col("_u") < F.lit(frac))
        if frac >= 1.0 or cand.count() >= n:
            return cand.orderBy("_u", *keys).limit(n).drop("_u")
        frac = min(1.0, frac * 2)


def weighted_pick(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """One value of ``key`` drawn with probability proportional to its row count.

    Rows are first counted per key (a partial aggregation, so a heavy key costs
    nothing extra), then one key is chosen by the Efraimidis-Spirakis rule:
    the largest log(u)/weight, with u a seeded uniform number per key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_w"))
    u = uniform(seed, key)
    score = F.log(F.greatest(u, F.lit(1e-300))) / F.col("_w")
    return counts.select(key, score.alias("_s")).agg(F.max_by(key, F.struct("_s", key)).alias(key)).where(
        F.col(key).isNotNull())
