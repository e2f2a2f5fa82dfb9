"""Ingest jobs: index pages to links, zipped CSV archives to a clean Parquet table.

``ingest_archives`` is the reusable job: it unpacks and parses the archives
on the executors and writes the reports partitioned by ``day`` and
``source_file`` with dynamic partition overwrite. A rerun over the same
archives, whether the earlier run finished or stopped part-way, replaces each
source's partitions instead of adding to them; inputs are never changed.
Unreadable archives are skipped and listed in a report beside the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.filters import ts_lit
from wakeline.schema import PING_COLUMNS
from wakeline.settings import job_dir
from wakeline.sources import archives as A
from wakeline.sources.links import archive_links
from wakeline.sources.sinks import archive_table, read_archive_table, read_day_table, with_day, write_partitions
from wakeline.sources.stage import materialize
from wakeline.sources.tables import read_pings, read_table


def archive_link_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive download links on the index pages, resolved to absolute URLs."""
    return archive_links(read_table(spark, tables_dir, "index_pages"))


def _unpacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unpack_archives(read_table(spark, tables_dir, "archives"))


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every CSV member inside the readable archives, with its origin."""
    return A.archive_lines(_unpacked(spark, tables_dir))


def parse_ping_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports parsed from the archives' lines; lines failing the schema are dropped."""
    return A.parse_lines(archive_members(spark, tables_dir))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive member: lines read, kept and rejected; unreadable archives flagged."""
    return A.member_summary(_unpacked(spark, tables_dir))


def bad_line_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rejected lines with their origin and a reason, written to a quarantine table."""
    out = out or os.path.join(job_dir(spark, "bad_line_quarantine", tables_dir), "quarantine")
    A.quarantine(archive_members(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ingest_archives(spark: SparkSession, archives: DataFrame, dest: str, modified_since=None) -> DataFrame:
    """Parse archives into the ping table at ``dest``; returns the unreadable ones (archive).

    Each source file in a readable archive takes the place of its earlier rows,
    also when none of its lines is kept; unreadable archives change nothing. The table
    changes in one step at the end. With ``modified_since`` only archives written
    at or after that time are read.
    """
    if modified_since is not None:
        archives = archives.where(F.col("modificationTime") >= ts_lit(modified_since))
    status = materialize(spark, A.archive_status(archives), "archive-status")
    whole = status.where("readable")
    lines = A.archive_lines(A.unpack_archives(archives.join(whole.select(F.col("archive").alias("path")), "path", "left_semi"), checked=True))
    sources = whole.select(F.explode(F.transform("members", A.source_file)).alias("source_file"))
    archive_table(dest).replace(with_day(A.parse_lines(lines)).select(*PING_COLUMNS, "source_file", "day"), sources, ["day"])
    return status.where("NOT readable").select("archive")


def archive_ingest(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Whole ingest of the archive table into a day and source partitioned Parquet table.

    Pass ``dest`` to ingest into an existing table: sources present again are
    replaced, others stay. Without it the table goes to a new run folder.
    """
    dest = dest or os.path.join(job_dir(spark, "archive_ingest", tables_dir), "pings")
    ingest_archives(spark, read_table(spark, tables_dir, "archives"), dest)
    return read_archive_table(spark, dest)


def archive_download_status(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per archive file name, linked or stored: whether it is at hand and whole, and the links to fetch it from.

    The links of missing or damaged files are written as a text list.
    """
    out = out or os.path.join(job_dir(spark, "archive_download_status", tables_dir), "to_fetch")
    name = lambda path: F.substring_index(path, "/", -1).alias("file_name")
    linked = archive_link_list(spark, tables_dir).groupBy(name("url")).agg(F.sort_array(F.collect_set("url")).alias("urls"))
    stored = A.archive_status(read_table(spark, tables_dir, "archives")).groupBy(name("archive")).agg(F.max("readable").alias("whole"))
    status = F.when(F.col("whole"), "stored").when(~F.col("whole"), "unreadable").otherwise("missing")
    found = materialize(spark, linked.join(stored, "file_name", "full").select(
        "file_name", status.alias("status"), F.coalesce("urls", F.array().cast("array<string>")).alias("urls"),
        (~F.coalesce("whole", F.lit(False)) & F.col("urls").isNotNull()).alias("to_fetch"),
    ), "archive-status")
    found.where("to_fetch").select(F.explode("urls")).write.mode("overwrite").text(out)
    return found


def write_pings_by_day(pings: DataFrame, dest: str) -> None:
    """Rewrite reports as Parquet partitioned by calendar day, replacing the whole table."""
    # Days are gathered before they are written, large ones in several files.
    write_partitions(with_day(pings).hint("rebalance", F.col("day")), dest, ["day"], replace_all=True)


def pings_by_day_write(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Rewrite the ping archive partitioned by day, so time ranges read only their days."""
    dest = dest or os.path.join(job_dir(spark, "pings_by_day_write", tables_dir), "pings")
    write_pings_by_day(read_pings(spark, tables_dir), dest)
    return read_day_table(spark, dest)


# Reference SQL (DuckDB) for the link list; tests compare the job with it.
ARCHIVE_LINK_LIST_SQL = (
    "SELECT page_url, CASE WHEN starts_with(v, 'http') THEN v "
    "ELSE regexp_extract(page_url, '^(.*)/', 1) || '/' || v END AS url "
    "FROM (SELECT page_url, unnest(regexp_extract_all(html, 'href=\"([^\"]*\\.zip)\"', 1)) AS v FROM index_pages)"
)
