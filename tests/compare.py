"""Helpers that run a query on Spark and its reference SQL on DuckDB and compare the rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

TABLES = ("admissions", "transfers", "summaries", "patients", "insurers", "services", "physicians", "rooms", "units")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def normalize_rows(rows) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in rows]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, normalize_rows(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalize_rows(df.collect())


def multiset_diff(left: list[tuple], right: list[tuple]) -> tuple[Counter, Counter]:
    a, b = Counter(left), Counter(right)
    return a - b, b - a
