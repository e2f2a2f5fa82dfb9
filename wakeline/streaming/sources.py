"""Streaming readers for position reports and archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.schema import PING_SCHEMA


def ping_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Position reports from Parquet files arriving in ``folder``, oldest files first."""
    reader = spark.readStream.schema(PING_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def archive_stream(spark: SparkSession, folder: str, glob: str = "*.zip", max_files: int | None = None,
                   fmt: str = "binaryFile") -> DataFrame:
    """Archive files arriving in ``folder`` as (path, modificationTime, length, content).

    ``binaryFile`` reads ZIP files as they land (oldest first); ``parquet``
    reads tables of archive rows in that same shape.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    when = T.TimestampType() if fmt == "binaryFile" else T.TimestampNTZType()
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("modificationTime", when),
        T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
    ])
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
                     "length", "content")
