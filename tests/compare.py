"""Compare a query's DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_sql(con, sql, cols):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=repr)


def assert_same(df, con, sql):
    cols = df.columns
    got = rows_of_spark(df, cols)
    exp = rows_of_sql(con, sql, cols)
    assert len(got) == len(exp), f"{len(got)} rows, reference has {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"first difference: {g} != {e}"
