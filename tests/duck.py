"""Running a DuckDB statement over a folder of parquet tables and comparing rows."""

from __future__ import annotations

import collections
import glob
import math
import os

import duckdb


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(records) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in records)


def run(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], collections.Counter]:
    cur = con.execute(sql)
    return [c[0] for c in cur.description], rows(cur.fetchall())
