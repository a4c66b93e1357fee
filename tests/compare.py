"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def norm(v, dtype=None):
    """Plain, comparable Python values; ``dtype`` (the Spark type) tells structs from maps."""
    from pyspark.sql import types as T
    if v is None:
        return None
    if isinstance(dtype, T.StructType):
        vals = list(v.values()) if isinstance(v, dict) else list(v)
        return tuple(norm(x, f.dataType) for x, f in zip(vals, dtype.fields))
    if isinstance(dtype, T.ArrayType) and isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x, dtype.elementType) for x in v)
    if isinstance(dtype, T.MapType):
        items = v.items() if isinstance(v, dict) else v
        return tuple(sorted((norm(k, dtype.keyType), norm(x, dtype.valueType)) for k, x in items))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.generic):
        return norm(v.item())
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def sort_key(row):
    def k(v):
        if isinstance(v, float):
            return (1, round(v, 4))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        if v is None:
            return (0, "")
        return (3, str(v))
    return tuple(k(v) for v in row)


def close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_matches(df, tables_dir: str, sql: str, tol: float = 1e-6, check_order: bool = False):
    cols, expected = duck(tables_dir, sql)
    got_rows = df.collect()
    got_cols = df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    types = [f.dataType for f in df.schema.fields]
    got = [tuple(norm(r[c], t) for c, t in zip(got_cols, types)) for r in got_rows]
    exp = [tuple(norm(r[c], t) for c, t in zip(cols, types)) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not check_order:
        got.sort(key=sort_key)
        exp.sort(key=sort_key)
    bad = [(g, e) for g, e in zip(got, exp) if not close(g, e, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
