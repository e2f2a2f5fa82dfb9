"""Readers for the position archive and the port list stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.schema import PING_COLUMNS
from wakeline.settings import stage_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed position archive, 17 columns in file order."""
    return read_table(spark, tables_dir, "pings").select(*PING_COLUMNS)


def read_ais(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """Every Parquet file under ``root`` as one table.

    With ``recursive=False`` partition folders such as ``day=...`` are
    discovered and become columns (so time filters can prune them); with
    ``recursive=True`` nested folders of any layout are read, without
    partition columns.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(root)


def read_ping_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every report in the ``.parquet`` files below ``root``, at any depth and under any name.

    Folder names add no columns. Spark passes over files whose names start
    with ``_`` or ``.``, so those are first copied to the run's own folder.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = hadoop.Path(root)
    files, paths, hidden = folder.getFileSystem(conf), [], stage_dir(spark, "hidden-files")
    found = files.listFiles(folder, True)
    while found.hasNext():
        path = found.next().getPath()
        if path.getName().endswith(".parquet"):
            if path.getName()[0] in "_.":
                copy = hadoop.Path(f"{hidden}/{len(paths)}.parquet")
                hadoop.FileUtil.copy(files, path, copy.getFileSystem(conf), copy, False, conf)
                path = copy
            paths.append(path.toString())
    return spark.read.option("recursiveFileLookup", "true").parquet(*paths).select(*PING_COLUMNS)


def read_ports_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ports")


def read_ports_csv(spark: SparkSession, path: str) -> DataFrame:
    """A port list CSV with a header whose names may differ; columns bind by position.

    Quoted fields may hold commas (tonnage "12,345,678"); a row that does not
    fit the schema fails the read.
    """
    from wakeline.schema import PORT_CSV_SCHEMA

    return (
        spark.read.schema(PORT_CSV_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
