"""Intermediate tables written to shared storage.

A written table cuts a long lineage: work after it restarts from the table
instead of recomputing everything before it when an executor is lost, and a
table read by several branches of one plan is computed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.settings import stage_dir


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder of the shared folder and read it back."""
    path = stage_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
