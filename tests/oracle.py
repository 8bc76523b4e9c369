"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["trade_events", "account_events", "landing_lines", "load_batches", "audit_history"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else str(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(tables_dir)
    return normalized(con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall())


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    cols = df.columns
    left = spark_rows(df)
    right = duck_rows(tables_dir, sql, cols)
    if ordered:
        assert left == right
        return
    lc, rc = Counter(left), Counter(right)
    only_spark = list((lc - rc).elements())[:5]
    only_duck = list((rc - lc).elements())[:5]
    assert lc == rc, f"{len(left)} vs {len(right)} rows; spark-only {only_spark}; duckdb-only {only_duck}"
