"""Zipped CSV position archives: unpack, parse, quarantine and summarise.

The archive table has one row per ZIP file (path, modificationTime, length,
content). Unpacking runs on the executors with ``mapInPandas``: each task
opens its ZIP files from the binary column and streams the ``.csv`` members
line by line in bounded batches, so no archive passes through the driver and
no member is held whole in memory. Parsing then happens in Spark SQL: one
regular expression checks that a line is exactly 17 comma-separated fields
(double-quoted fields may hold commas, "" is a quote), and typed checks decide
what is kept. Because parsing is an explicit filter, which lines are kept
never depends on which columns a later step selects.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.schema import PING_COLUMNS, PING_FIELDS

# Ship this module's task code by value, so executors need not have the
# package installed to run the unpacking step.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNPACKED_SCHEMA = "archive string, member string, readable boolean, line_no bigint, line string"

# What reading a damaged archive can raise.
_DAMAGE = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, NotImplementedError, RuntimeError)

# Lines per pandas batch handed back to Spark.
_BATCH_LINES = 20_000

_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*'
# A whole line of exactly 17 CSV fields.
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD})){{16}}$"
# One field, starting at the line start or just after a comma.
FIELD_PATTERN = rf"(?<=^|,)({_FIELD})"

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
_FRACTIONAL = r"^[+-]?[0-9]*\.[0-9]+$"

_FLOAT_COLUMNS = [n for n, t in PING_FIELDS if t.typeName() == "float"]
_INT_COLUMNS = [n for n, t in PING_FIELDS if t.typeName() == "integer"]


def _rows(archive: str, member: str | None, readable: bool, numbered: list[tuple[int, str | None]]) -> pd.DataFrame:
    return pd.DataFrame({
        "archive": archive,
        "member": member,
        "readable": readable,
        "line_no": [n for n, _ in numbered],
        "line": [s for _, s in numbered],
    }, columns=["archive", "member", "readable", "line_no", "line"])


def _unpack_one(path: str, content: bytes, checked: bool = False) -> Iterator[pd.DataFrame]:
    """Rows of one archive: a marker per member (line 0) and then its lines.

    Every member is checked first, so an archive that is not a readable ZIP, or
    is damaged anywhere, yields a single row with readable false and no lines.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = [i.filename for i in zf.infolist() if i.filename.endswith(".csv")]
        damaged = not checked and zf.testzip() is not None
    except _DAMAGE:
        damaged = True
    if damaged:
        yield _rows(path, None, False, [(0, None)])
        return
    with zf:
        for name in members:
            buf: list[tuple[int, str | None]] = [(0, None)]
            n = 0
            with zf.open(name) as fh:
                for raw in fh:
                    n += 1
                    if raw.endswith(b"\n"):
                        raw = raw[:-1]
                    if raw.endswith(b"\r"):
                        raw = raw[:-1]
                    buf.append((n, raw.decode("utf-8", errors="replace")))
                    if len(buf) >= _BATCH_LINES:
                        yield _rows(path, name, True, buf)
                        buf = []
            if buf:
                yield _rows(path, name, True, buf)


def _unpack_batches(batches: Iterator[pd.DataFrame], checked: bool = False) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield from _unpack_one(path, content, checked)


def unpack_archives(archives: DataFrame, checked: bool = False) -> DataFrame:
    """Every archive's ``.csv`` members as lines, plus status markers.

    Columns: archive, member, readable, line_no, line. Each member also gets
    a marker row with line_no 0 and no text, so empty members are still
    visible; an unreadable archive gives a single row with readable false.
    Archives known to be whole (``checked``) are not tested again.
    """
    src = archives.select("path", "content")
    # Each archive is unpacked by one task. When the table arrives in fewer
    # splits than the cluster has cores (a few large row groups), spread the
    # archives first; a table already split finely is not shuffled.
    cores = archives.sparkSession.sparkContext.defaultParallelism
    try:
        splits = src.rdd.getNumPartitions()
    except Exception:
        splits = cores
    if splits < cores:
        src = src.repartition(cores, "path")
    return src.mapInPandas(partial(_unpack_batches, checked=checked), UNPACKED_SCHEMA)


def _status_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        members: list[list[str] | None] = []
        for content in pdf["content"]:
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    names = [i.filename for i in zf.infolist() if i.filename.endswith(".csv")]
                    members.append(names if zf.testzip() is None else None)
            except _DAMAGE:
                members.append(None)
        yield pd.DataFrame({"archive": pdf["path"], "readable": [m is not None for m in members], "members": members})


def archive_status(archives: DataFrame) -> DataFrame:
    """Whether each archive is a ZIP file whose members are all undamaged, and its CSV members."""
    return archives.select("path", "content").mapInPandas(_status_batches, "archive string, readable boolean, members array<string>")


def source_file(member: Column) -> Column:
    """The name that a member's rows are stored under."""
    return F.substring_index(member, ".", 1)


def archive_lines(unpacked: DataFrame) -> DataFrame:
    """Only the member lines: archive, member, line_no (from 1), line."""
    return unpacked.where(F.col("readable") & (F.col("line_no") >= 1)).select("archive", "member", "line_no", "line")


def unreadable_archives(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(~F.col("readable")).select("archive").distinct()


def _kind(dtype) -> str:
    return {"float": "f", "integer": "i", "timestamp_ntz": "t"}.get(dtype.typeName(), "s")


# Per-column kind of check, in file order: id, time, float, integer or text.
_KINDS = ["id"] + [_kind(t) for _, t in PING_FIELDS[1:]]


def _parse_time(v: Column) -> Column:
    return F.when(v.rlike(_TIME), v.try_cast("timestamp_ntz"))


def _field_problem(v: Column, kind: Column, name: Column) -> Column:
    """Why one field fails its column's type (NULL when it fits); NULL fields fit."""
    frac = v.rlike(_FRACTIONAL) & ~v.rlike(_WHOLE)
    bad_int = ~v.rlike(_WHOLE) | v.try_cast("double").try_cast("int").isNull()
    return (
        F.when((kind == "id") & v.isNull(), F.lit("empty MMSI"))
        .when((kind == "id") & (v == "MMSI"), F.lit("header line"))
        .when(v.isNull(), F.lit(None).cast("string"))
        .when((kind == "t") & (~v.rlike(_TIME) | _parse_time(v).isNull()), F.lit("bad time"))
        .when((kind == "f") & ~v.rlike(_DECIMAL), F.concat(F.lit("bad number in "), name))
        .when((kind == "i") & frac, F.concat(F.lit("fractional "), name))
        .when((kind == "i") & bad_int, F.concat(F.lit("bad integer in "), name))
    )


def _unquoted(f: Column) -> Column:
    """A field's text: quotes removed and "" turned into ", NULL when empty."""
    inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - F.lit(2)), '""', '"')
    v = F.when(f.startswith('"'), inner).otherwise(f)
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse member lines and tag each with why it is rejected (NULL if kept).

    Input: archive, member, line_no, line (other columns are carried along).
    Output adds the 17 typed columns, ``source_file`` (member name up to its
    first dot), ``blank``, ``header`` (the member's first line) and
    ``reason``. Each line is split once; every field check runs in one pass
    over the field array, which keeps the generated code small even when a
    filter on ``reason`` is pushed down.
    """
    line = F.col("line")
    split = F.transform(F.regexp_extract_all(line, F.lit(FIELD_PATTERN), F.lit(1)), _unquoted)
    df = lines.withColumn("_ok17", line.rlike(LINE_PATTERN)).withColumn("_fields", F.when(F.col("_ok17"), split))
    kinds = F.array(*[F.lit(k) for k in _KINDS])
    names = F.array(*[F.lit(n) for n in PING_COLUMNS])
    problems = F.zip_with(
        F.arrays_zip(F.col("_fields").alias("v"), kinds.alias("k")), names,
        lambda vk, n: _field_problem(vk["v"], vk["k"], n),
    )
    reason = F.when(~F.col("_ok17"), F.lit("not 17 fields")).otherwise(
        F.try_element_at(F.filter(problems, lambda x: x.isNotNull()), F.lit(1)))

    typed = []
    for i, (name, dtype) in enumerate(PING_FIELDS):
        v = F.col("_fields")[i]
        if name == "BaseDateTime":
            v = _parse_time(v)
        elif dtype.typeName() == "float":
            v = v.try_cast("double").cast("float")
        elif dtype.typeName() == "integer":
            v = v.try_cast("double").try_cast("int")
        typed.append(F.when(F.col("_reason").isNull(), v).alias(name))
    blank = line.rlike(r"^\s*$")
    extra = [c for c in lines.columns if c not in ("archive", "member", "line_no", "line")]
    return df.withColumn("_reason", reason).select(
        "archive", "member", "line_no", "line", *extra,
        *typed,
        source_file(F.col("member")).alias("source_file"),
        blank.alias("blank"),
        F.coalesce(F.col("line_no") == 1, F.lit(False)).alias("header"),
        F.col("_reason").alias("reason"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed position reports from member lines; failing lines are dropped.

    The first line of each member is its header and is skipped; blank lines
    are dropped. Returns the 17 columns and ``source_file``.
    """
    c = classify_lines(lines)
    return c.where(~F.col("header") & ~F.col("blank") & F.col("reason").isNull()).select(*PING_COLUMNS, "source_file")


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines the parser rejects (not headers, not blank), with their origin and a reason."""
    c = classify_lines(lines)
    return c.where(~F.col("header") & ~F.col("blank") & F.col("reason").isNotNull()).select(
        "archive", "member", "line_no", "line", "reason")


def member_summary(unpacked: DataFrame) -> DataFrame:
    """Per .csv member of a readable archive: lines read, kept and rejected.

    Unreadable archives get one row with member NULL, readable false and
    zero counts. Marker rows (line 0) make empty members visible, so one
    aggregation over the unpacked rows gives every count in a single pass.
    """
    tagged = unpacked.withColumn("_real", F.col("line_no") >= 1)
    cls = classify_lines(tagged.select("archive", "member", "line_no", "line", "readable", "_real"))
    body = F.col("_real") & ~F.col("header") & ~F.col("blank")
    return cls.groupBy("archive", "member", "readable").agg(
        F.count(F.when(F.col("_real"), F.lit(1))).alias("n_lines"),
        F.count(F.when(body & F.col("reason").isNull(), F.lit(1))).alias("n_kept"),
        F.count(F.when(body & F.col("reason").isNotNull(), F.lit(1))).alias("n_rejected"),
    ).select("archive", "member", "readable", "n_lines", "n_kept", "n_rejected")


def read_archive_files(spark, folder: str, glob: str = "*.zip", recursive: bool = False) -> DataFrame:
    """ZIP files in a folder as the archive table: path, modificationTime, length, content.

    Spark's binary file source lists and reads the files on the executors;
    the result feeds ``unpack_archives`` like the stored archive table.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modificationTime"),
                     "length", "content")


def read_csv_lines(spark, folder: str, glob: str = "*.csv") -> DataFrame:
    """Plain (unzipped) CSV report files as lines: archive, member, line_no, line.

    Line numbers are not known when a file is split across tasks, so
    ``line_no`` is NULL; a header line is then recognised by its content (its
    MMSI field reads ``MMSI``) and rejected like a repeated header.
    """
    lines = spark.read.option("pathGlobFilter", glob).text(folder)
    name = F.col("_metadata.file_name")
    return lines.select(
        F.col("_metadata.file_path").alias("archive"),
        name.alias("member"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )


def read_ais_csv(spark, folder: str, glob: str = "*.csv") -> DataFrame:
    """Typed reports from a folder of plain CSV files, with ``source_file``; bad lines dropped."""
    c = classify_lines(read_csv_lines(spark, folder, glob))
    return c.where(~F.col("blank") & F.col("reason").isNull()).select(*PING_COLUMNS, "source_file")
