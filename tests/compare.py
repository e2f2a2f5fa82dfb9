"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb


def duck(tables_dir: str, sql: str, names=("pings", "ports", "archives", "index_pages")):
    con = duckdb.connect()
    for n in names:
        path = os.path.join(tables_dir, f"{n}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def same_rows(left, right, digits: int = 6) -> tuple[bool, str]:
    a = sorted((_norm(r, digits) for r in left), key=repr)
    b = sorted((_norm(r, digits) for r in right), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
