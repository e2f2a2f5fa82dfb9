"""Session-level helpers: where jobs keep tables and checkpoints.

Jobs that write (ingest, day-partitioned rewrites, streaming sinks and their
progress logs) put their output under the session's checkpoint folder, which a
cluster points at shared storage. A session on one machine that has none gets
a fresh temporary folder; on a cluster a missing folder is an error.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; only a session on one machine may leave it unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="wakeline-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A new folder for one run of a job over given inputs, inside the shared folder.

    Runs of the same job over the same inputs sit side by side under one
    folder named after the inputs; each run starts empty, so it never picks
    up tables or streaming progress left by an earlier run. Callers that want
    a run to resume or replace an earlier one pass that folder explicitly.
    """
    import uuid

    tag = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "wakeline", job, tag, f"run-{uuid.uuid4().hex[:12]}")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def rows_per_chunk(spark: SparkSession) -> int:
    """Rows one task may hold for a single vessel before the vessel is split.

    Read from the session setting ``wakeline.rowsPerChunk`` (default 1,000,000).
    """
    return int(spark.conf.get("wakeline.rowsPerChunk", "1000000"))


def stage_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one intermediate table of this run, inside the shared folder."""
    import uuid

    return os.path.join(shared_dir(spark), "wakeline", "stages", f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """The folder and file name pattern under which a stream finds a stored table's files.

    A table is a folder of part files, as Spark writes it, or single files beside other tables.
    """
    path = table_path(tables_dir, name)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(p) and files.getFileStatus(p).isDirectory():
        return path, "*.parquet"
    return tables_dir, f"{name}*.parquet"
