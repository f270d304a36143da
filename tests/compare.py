"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str):
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    s_cols, s_rows = rows_of(df)
    d_cols, d_rows = run_sql(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = [tuple(norm(v) for v in r) for r in s_rows]
    d = [tuple(norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d
        return
    cs, cd = Counter(s), Counter(d)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert cs == cd, (f"{len(s)} vs {len(d)} rows; only in Spark: {only_s}; "
                      f"only in reference: {only_d}")
