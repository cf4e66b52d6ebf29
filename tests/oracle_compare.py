"""Helpers that compare a job's rows with its DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    return ("v", v)


def canonical(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = canonical(spark_rows), canonical(duck_rows)
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
