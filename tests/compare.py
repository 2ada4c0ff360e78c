"""Compare a Spark job's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def normalised_rows(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, sql: str, folder: str, digits: int = 6):
    """(ok, message): the Spark rows and the SQL rows agree after rounding."""
    cols = spark_df.columns
    ours = normalised_rows([tuple(r) for r in spark_df.collect()], digits)
    con = duck_views(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    theirs_raw = rel.fetchall()
    idx = [names.index(c) for c in cols]
    theirs = normalised_rows([tuple(r[i] for i in idx) for r in theirs_raw], digits)
    if len(ours) != len(theirs):
        return False, f"row counts differ: spark {len(ours)} vs sql {len(theirs)}"
    bad = [(a, b) for a, b in zip(ours, theirs) if a != b]
    if bad:
        return False, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}"
    return True, f"{len(ours)} rows agree"
