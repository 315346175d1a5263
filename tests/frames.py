"""Build small raw-table frames from a few hand-written rows (missing columns are NULL)."""

from __future__ import annotations

import datetime as dt

from subtrack.sources.tables import SCHEMAS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)
