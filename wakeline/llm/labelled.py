"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that any classifier is fitted on.
MAX_LABELLED = 20_000


def fold(id_column: str | Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    id_column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = MAX_LABELLED) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, chosen by a hash of their ids.

    Rows without an id or a label are left out. Of the labels of one id the
    largest counts; every document with the id is taken. The chosen ids are
    few enough to broadcast.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = chosen.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
