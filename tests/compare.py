"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["occurrence_docs", "occurrence_pages", "harvest_runs", "continent_boxes"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return norm(v.item(), places)
    return v


def rows_of(records, columns, places: int = 6):
    out = [tuple(norm(r[c], places) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df, places: int = 6):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, places)


def duck_rows(con, sql: str, columns, places: int = 6):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, r)) for r in cur.fetchall()]
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL result lacks columns {missing}"
    return rows_of(recs, columns, places)


def assert_same(spark_df, con, sql: str, places: int = 6):
    cols, got = spark_rows(spark_df, places)
    want = duck_rows(con, sql, cols, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
