"""Compare a query's DataFrame with DuckDB SQL over the same feed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(df, data_dir: str, sql: str) -> list[str]:
    """Problems found comparing the rows of ``df`` (restricted to the SQL's
    columns) with the SQL's rows, as multisets."""
    cols, expected = duck(data_dir, sql)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        return [f"missing columns {missing}"]
    got = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    if got_s == want_s:
        return []
    extra = [r for r in got_s if r not in want_s][:3]
    lacking = [r for r in want_s if r not in got_s][:3]
    return [f"{len(got)} rows vs {len(want)} expected; columns {cols}; only in query {extra}; only in SQL {lacking}"]
