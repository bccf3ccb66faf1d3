"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.5g}")))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, folder: str) -> None:
    """Same columns and the same multiset of rows; doubles compared with a tolerance."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows"
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = sorted((s - d).elements(), key=_sort_key)
    only_d = sorted((d - s).elements(), key=_sort_key)
    bad = [(a, b) for a, b in zip(only_s, only_d) if not _close(a, b)]
    assert len(only_s) == len(only_d) and not bad, (
        f"{len(only_s)} rows differ; first: {bad[:3] or (only_s[:3], only_d[:3])}")


def assert_frames_equal(actual, expected) -> None:
    """Two DataFrames hold the same multiset of rows (columns compared by name)."""
    cols = sorted(expected.columns)
    assert sorted(actual.columns) == cols
    a = Counter(tuple(_norm(v) for v in r) for r in actual.select(*cols).collect())
    e = Counter(tuple(_norm(v) for v in r) for r in expected.select(*cols).collect())
    assert a == e, f"only actual: {list((a - e).elements())[:3]}; only expected: {list((e - a).elements())[:3]}"
