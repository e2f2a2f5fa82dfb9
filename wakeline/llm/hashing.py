"""Words hashed into a fixed number of buckets, and weights looked up by bucket, with SQL functions alone."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket(buckets: int, *words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(buckets)).cast("int")


def table(weights: list[float]) -> Column:
    """A constant array of weights, folded into the plan once."""
    return F.from_json(F.lit(json.dumps([round(w, 9) for w in weights])), "array<double>")


def total(buckets: Column, weights: list[float]) -> Column:
    """The sum of the weights of an array of buckets; 0 for an empty one."""
    constant = table(weights)
    return F.aggregate(buckets, F.lit(0.0), lambda sum_, b: sum_ + F.get(constant, b))
