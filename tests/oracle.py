"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["site_directory", "upload_batches", "stored_objects", "encounter_cells",
          "diagnosis_cells", "flat_rows", "period_rows", "manifest_files", "ledger_deltas",
          "region", "nation", "customer", "orders", "lineitem"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # Struct values in field order, like a Spark Row.
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in out)


def compare(df, con, sql: str) -> tuple[Counter, Counter]:
    """(rows only Spark returned, rows only the statement returned)."""
    a = rows_of_spark(df)
    b = rows_of_sql(con, sql, df.columns)
    return a - b, b - a
