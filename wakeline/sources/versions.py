"""Parquet tables whose parts are replaced as a whole, in one step.

New rows go to a folder of their own. A small list then says which folder holds the
current rows of each key (a source file, a bucket of vessels), and a new list takes
effect at once when Spark marks it as complete. A job stopped before that leaves
the table as it was; run again, it writes a new folder. Replaced rows stay on disk
until somebody deletes the folders that ``unused_commits`` names. One job at a time may write.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _listed(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in files.listStatus(folder)] if files.exists(folder) else []


class VersionedTable:
    """A table under ``root`` in which all rows of one ``key`` are replaced together."""

    def __init__(self, root: str, key: str) -> None:
        self.root, self.key = root.rstrip("/"), key

    def _current(self, spark: SparkSession) -> tuple[int, DataFrame | None]:
        """The greatest number of any list, and the newest complete list."""
        numbers = sorted((int(name) for name in _listed(spark, f"{self.root}/versions") if name.isdigit()), reverse=True)
        for number in numbers:
            if "_SUCCESS" in _listed(spark, f"{self.root}/versions/{number}"):
                return numbers[0], spark.read.parquet(f"{self.root}/versions/{number}")
        return (numbers[0] if numbers else 0), None

    def replace(self, rows: DataFrame, keys: DataFrame, by: Sequence[str] = ()) -> None:
        """Puts ``rows`` in the place of all rows whose key is in ``keys``, whether or not it has new ones.

        Files are partitioned by ``by`` and the key.
        """
        spark, commit = rows.sparkSession, uuid.uuid4().hex
        rows.write.partitionBy(*by, self.key).parquet(f"{self.root}/data/commit={commit}")
        new = keys.select(F.col(self.key).cast("string").alias("key")).distinct().withColumn("commit", F.lit(commit))
        number, current = self._current(spark)
        if current is not None:
            new = current.where("key is not null").join(new, "key", "left_anti").select("key", "commit").unionByName(new)
        # The row without a key keeps the columns of a table that has no rows yet.
        columns = spark.range(1).select(F.lit(None).cast("string").alias("key"), F.lit(commit).alias("commit"), F.lit(rows.schema.json()).alias("columns"))
        new.unionByName(columns, allowMissingColumns=True).write.parquet(f"{self.root}/versions/{number + 1}")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current rows; None before the first ones were written."""
        _, current = self._current(spark)
        if current is None:
            return None
        schema = StructType.fromJson(json.loads(current.where("key is null").first()["columns"]))
        stored = spark.read.schema(StructType([*schema, StructField("commit", StringType())])).parquet(f"{self.root}/data")
        held = current.where("key is not null").select(F.col("key").alias("_key"), F.col("commit").alias("_commit"))
        same = (F.col(self.key).cast("string") == F.col("_key")) & (F.col("commit") == F.col("_commit"))
        return stored.join(held, same, "left_semi").select(*schema.fieldNames())

    def unused_commits(self, spark: SparkSession) -> list[str]:
        """Folders whose rows have all been replaced, or were never part of the table."""
        _, current = self._current(spark)
        used = {row["commit"] for row in current.select("commit").distinct().collect()} if current is not None else set()
        return [f"{self.root}/data/{name}" for name in _listed(spark, f"{self.root}/data") if name.startswith("commit=") and name[7:] not in used]
