"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("comments", "submissions", "communities", "dump_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same(df, sql: str, folder: str, digits: int = 6) -> None:
    """Assert that ``df`` and the DuckDB statement return the same multiset of rows."""
    got = rows_of([tuple(r) for r in df.collect()], digits)
    want = rows_of(duck(folder).execute(sql).fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
