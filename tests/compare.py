"""Row comparison between a Spark DataFrame and DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, digits)
    return v


def normalise(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same_rows(df, con, sql, columns=None, digits=9):
    columns = columns or df.columns
    got = normalise(spark_rows(df, columns), digits)
    want = normalise(duck_rows(con, sql, columns), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
    return sum(want.values())
