"""Batches of stored tables, and which of them a published table shows."""

from __future__ import annotations

import datetime as dt
import uuid

from subtrack.operators import publish as U
from subtrack.sources.store import BatchTable, PublishedTable

D1, D2 = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
SCHEMA = ("order_date date, region string, mta_order_type string, "
          "unified_attribution_key string, markov_conversions double, "
          "first_touch_conversions double, last_touch_conversions double, "
          "linear_touch_conversions double, _last_updated date")


def _rows(spark, rows):
    return spark.createDataFrame([(d, r, "winback", k, v, v, v, v, D1) for d, r, k, v in rows],
                                 SCHEMA)


def _keys(df):
    return sorted(((r.order_date, r.region or "", r.unified_attribution_key, r.markov_conversions)
                   for r in df.collect()))


def _target(spark, scope):
    table = PublishedTable(spark, spark.conf.get("spark.sql.warehouse.dir") + f"/t-{uuid.uuid4().hex}", scope)
    assert not table.exists()
    table.rebuild(_rows(spark, [(D1, "NA", "A", 1.0), (D1, "NA", "B", 1.0), (D2, "NA", "C", 1.0), (D1, None, "A", 1.0)]))
    return table


def test_upsert_and_replace_scope(spark):
    batch = _rows(spark, [(D1, "NA", "A", 5.0), (D1, None, "A", 7.0)])
    up, rep = _target(spark, U.MERGE_KEYS), _target(spark, U.SCOPE_KEYS)
    for _ in range(2):  # publishing again changes nothing
        assert _keys(up.publish(batch)) == sorted([
            (D1, "NA", "A", 5.0), (D1, "NA", "B", 1.0), (D2, "NA", "C", 1.0), (D1, "", "A", 7.0)])
        assert _keys(rep.publish(batch)) == sorted([(D1, "NA", "A", 5.0), (D2, "NA", "C", 1.0), (D1, "", "A", 7.0)])
    assert len(_keys(rep.read(upto=0))) == 4


def test_latest_batch_is_the_whole_content(spark):
    table = BatchTable(spark, spark.conf.get("spark.sql.warehouse.dir") + f"/t-{uuid.uuid4().hex}")
    table.rebuild(_rows(spark, [(D1, "NA", "A", 1.0)]))
    table.rebuild(_rows(spark, [(D2, "EU", "B", 2.0)]))
    assert _keys(table.read()) == [(D2, "EU", "B", 2.0)]


def test_incomplete_batches_do_not_count(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/published")
    table.rebuild(spark.range(3))
    spark.range(9).write.parquet(f"{tmp_path}/published/batch=1")
    (tmp_path / "published" / "batch=1" / "_SUCCESS").unlink()  # as left by a job that stopped while writing
    assert table.read().count() == 3
    table.rebuild(spark.range(5))
    assert table.read().count() == 5 and table.batches() == [0, 2]
