"""Comparison helpers: rows of Spark and DuckDB results as sortable, rounded tuples."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from subtrack.plans import attribution, checks, last_touch, orders, portfolio, retention, weekly
from subtrack.sources.tables import SCHEMAS

PLAN_MODULES = (retention, orders, last_touch, attribution, portfolio, checks, weekly)


def plan_function(name: str):
    for m in PLAN_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v + 1e-9, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
