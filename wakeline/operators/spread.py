"""Shuffles whose tasks stay small however large the table is.

Left to itself, Spark joins shuffled parts until each holds many megabytes of
compressed rows, which take many times that in a sort or a hash table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

#: Rows of a shuffled part, on average.
ROWS_PER_PART = 400_000


def parts_for(df: DataFrame, rows: int) -> int | None:
    """Parts into which ``rows`` rows are dealt; None if the cores' equal shares are small enough."""
    parts = math.ceil(rows / ROWS_PER_PART)
    return parts if parts > df.sparkSession.sparkContext.defaultParallelism else None


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each key together, in as many parts as its size asks for.

    Grouping by ``keys`` then needs no other shuffle, and no task holds more groups
    than one part has. ``df`` is counted first, so it should be cheap to read.
    """
    parts = parts_for(df, df.count())
    return df if parts is None else df.repartition(parts, *keys)
