"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("quote_messages", "poll_responses", "endpoints", "typed_lines", "committed_offsets", "live_quotes")


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    got = rows_of(spark_df, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    assert got == exp
