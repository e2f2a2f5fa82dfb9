"""Writers of partitioned Parquet ping tables.

Rewrites use dynamic partition overwrite: only the partitions present in the
new data are replaced, atomically at job commit, so a rerun (or a resumed
run after a stop) replaces its own partitions instead of appending, and
other partitions stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.schema import PING_FIELDS
from wakeline.sources.versions import VersionedTable

ARCHIVE_TABLE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in PING_FIELDS]
    + [T.StructField("source_file", T.StringType(), True), T.StructField("day", T.DateType(), True)]
)

DAY_TABLE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in PING_FIELDS] + [T.StructField("day", T.DateType(), True)]
)


def with_day(pings: DataFrame) -> DataFrame:
    """Add ``day``, the calendar date of the report time (NULL for NULL times)."""
    return pings.withColumn("day", F.to_date("BaseDateTime"))


def write_partitions(df: DataFrame, dest: str, by: list[str], replace_all: bool = False) -> None:
    """Write Parquet partitioned by ``by``.

    With ``replace_all`` the whole table is replaced; otherwise only the
    partitions present in ``df`` are.
    """
    mode = "static" if replace_all else "dynamic"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*by).parquet(dest)


def archive_table(dest: str) -> VersionedTable:
    """The ingested ping table, in which each source file is replaced as a whole."""
    return VersionedTable(dest, "source_file")


def read_archive_table(spark: SparkSession, dest: str) -> DataFrame:
    """The current rows of the ingested ping table."""
    return archive_table(dest).read(spark).select(*ARCHIVE_TABLE_SCHEMA.fieldNames())


def read_day_table(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.schema(DAY_TABLE_SCHEMA).parquet(dest).select(*DAY_TABLE_SCHEMA.fieldNames())
