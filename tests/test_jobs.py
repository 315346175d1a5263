"""Weekly job guards, snapshot round trip and schema checks."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from subtrack.plans import attribution, weekly
from subtrack.sources.tables import SchemaMismatch, check_schema, SCHEMAS


def _root(spark):
    return spark.conf.get("spark.sql.warehouse.dir") + f"/job-{uuid.uuid4().hex}"


def test_empty_extract_fails_and_writes_nothing(spark, data_dir):
    root = _root(spark)
    with pytest.raises(weekly.EmptyExtract):
        weekly.run_weekly_attribution(spark, f"{data_dir}/sf0.001", run_date="2031-01-06",
                                      target_root=root)
    assert not Path(root.removeprefix("file:")).exists()


def test_weekly_run_publishes_once_and_reruns_cleanly(spark, data_dir):
    root = _root(spark)
    tables = f"{data_dir}/sf0.01"
    first = weekly.run_weekly_attribution(spark, tables, target_root=root)
    gaps = first.reconciliation.where("is_discrepancy").count()
    assert first.status == ("warning" if gaps else "ok")
    skipped = attribution.skipped_slices(spark, tables)
    assert skipped.count() > 0
    assert first.skipped.exceptAll(skipped).count() == 0 and skipped.exceptAll(first.skipped).count() == 0
    published = sorted(map(tuple, first.published.collect()), key=str)
    again = weekly.run_weekly_attribution(spark, tables, target_root=root)
    assert sorted(map(tuple, again.published.collect()), key=str) == published
    batch_keys = first.batch.select("order_date", "region").distinct()
    stale = (first.published.join(batch_keys, ["order_date", "region"], "left_semi")
             .where(F.col("_last_updated") != F.lit("2026-12-28").cast("date")))
    assert stale.count() == 0
    table = weekly.published_table(spark, root, "dev")
    assert table.batches() == [0, 1, 2]
    added = spark.read.parquet(f"{table.path}/batch=1")  # a run writes its own batch and nothing else
    assert added.exceptAll(first.batch).count() == 0 and added.count() == first.batch.count()


def test_status_rows_of_runs(spark, data_dir):
    root, tables = _root(spark), f"{data_dir}/sf0.001"
    run = weekly.run_with_status(spark, tables, "2026-12-28", root)
    with pytest.raises(weekly.EmptyExtract):
        weekly.run_with_status(spark, tables, "2031-01-06", root)
    weekly.run_with_status(spark, tables, "2026-12-28", root)
    rows = sorted(tuple(map(str, r)) for r in weekly.run_status_table(spark, root, "dev").read().collect())
    published = str(run.published.count())
    assert rows == [
        ("2026-12-28", "2026-11-23", str(run.extract_rows), str(run.skipped.count()), run.status,
         str(run.batch.count()), published),
        ("2031-01-06", "2030-12-02", "0", "0", "None", "0", published)]


def test_history_keeps_every_version(spark, data_dir):
    history = weekly.published_attribution_history(spark, f"{data_dir}/sf0.01").cache()
    version = lambda k: history.where(F.col("version") == k).drop("version", "run_date")
    assert {(r.version, str(r.run_date)) for r in history.select("version", "run_date").distinct().collect()} == {
        (0, "None"), (1, "2026-12-28"), (2, "2026-12-28"), (3, "2026-12-29")}
    assert version(1).exceptAll(version(2)).count() == 0 and version(2).exceptAll(version(1)).count() == 0
    changed = version(3).exceptAll(version(2)).agg(F.min("order_date"), F.max("order_date")).first()
    assert str(changed[0]) >= "2026-10-01" and str(changed[1]) <= "2026-10-31"


def test_snapshot_round_trip_keeps_na_region(spark, data_dir):
    got = weekly.attribution_snapshot_csv(spark, f"{data_dir}/sf0.01")
    want = weekly.run_weekly_attribution(spark, f"{data_dir}/sf0.01", until="stage").batch
    assert got.where(F.col("region") == "NA").count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_schema_mismatch_is_rejected():
    changed = SCHEMAS["shop_orders"].fields[:-1]
    from pyspark.sql.types import StructType
    with pytest.raises(SchemaMismatch):
        check_schema(StructType(changed), SCHEMAS["shop_orders"], "shop_orders")
