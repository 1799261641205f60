"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["tap_files", "tap_lines", "lookup_files", "lookup_lines", "history_windows", "history_counts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def normalized(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    exp, act = normalized(expected), normalized(actual)
    exp_set, act_set = set(exp), set(act)
    missing = [r for r in exp if r not in act_set][:limit]
    extra = [r for r in act if r not in exp_set][:limit]
    return f"expected {len(exp)} rows, got {len(act)}; missing {missing}; extra {extra}"
