"""The CSV parser against an independent Python reading of the real archives."""

import csv
import io
import re
import zipfile
from datetime import datetime

import pyarrow.parquet as pq

from tests.conftest import tables
from wakeline.plans import ingest as PI
from wakeline.schema import PING_FIELDS

DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
WHOLE = re.compile(r"^[+-]?\d+(\.0*)?$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}$")
LINE = re.compile(r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*)){16}$')


def _value(text, dtype):
    if text == "":
        return True, None
    kind = dtype.typeName()
    if kind == "timestamp_ntz":
        if not TIME.match(text):
            return False, None
        try:
            return True, datetime.strptime(text.replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    if kind == "float":
        return (True, float(text)) if DECIMAL.match(text) else (False, None)
    if kind == "integer":
        if not WHOLE.match(text):
            return False, None
        v = int(float(text))
        return (True, v) if -2**31 <= v < 2**31 else (False, None)
    return True, text


def brute_parse(archives_path):
    kept = []
    for row in pq.read_table(archives_path).to_pylist():
        try:
            zf = zipfile.ZipFile(io.BytesIO(row["content"]))
        except zipfile.BadZipFile:
            continue
        for name in zf.namelist():
            if not name.endswith(".csv"):
                continue
            lines = zf.read(name).decode("utf-8", errors="replace").split("\n")
            if lines and lines[-1] == "":
                lines = lines[:-1]
            for line in lines[1:]:
                line = line[:-1] if line.endswith("\r") else line
                if line.strip() == "" or not LINE.match(line):
                    continue
                fields = next(csv.reader([line]))
                if len(fields) != 17 or fields[0] in ("", "MMSI"):
                    continue
                out, ok = [], True
                for text, (_, dtype) in zip(fields, PING_FIELDS):
                    good, v = _value(text, dtype)
                    ok = ok and good
                    out.append(v)
                if ok:
                    kept.append((out[0], out[1], name.split(".")[0]))
    return sorted(kept, key=repr)


def test_parser_matches_python_reading(spark):
    for folder in ("sf0.01", "odd"):
        d = tables(folder)
        got = sorted(((r.MMSI, r.BaseDateTime, r.source_file) for r in
                      PI.parse_ping_lines(spark, d).select("MMSI", "BaseDateTime", "source_file").collect()), key=repr)
        assert got == brute_parse(f"{d}/archives.parquet")
