"""Winback flags of orders that land in several batches."""

from __future__ import annotations

from frames import d, table, ts
from helpers import spark_rows
from subtrack.operators.sequences import winback_orders
from subtrack.streaming.orders import land_orders, read_winback_flags, winback_flag_stream
from subtrack.streaming.revisions import RevisionTable


def _orders(spark, rows):
    return table(spark, "shop_orders", [
        dict(order_id=k, customer_id=c, order_created_ts=ts(day), order_created_date=d(day)) for k, c, day in rows])


def _lines(spark, keys):
    return table(spark, "order_lines", [
        dict(order_id=k, order_line_id=k, is_qualified_product=True, line_item_purchase_type="OTP") for k in keys])


def test_flags_follow_late_orders(spark, tmp_path):
    # The first file has no qualified order; order 3 lands late and ends the winback of order 2.
    files = [[(9, 1, "2025-01-01")], [(1, 1, "2025-01-01"), (2, 1, "2025-12-01"), (4, 2, "2025-03-01")],
             [(3, 1, "2025-08-01"), (5, 3, "2025-03-01")]]
    lines = _lines(spark, range(1, 6))
    for k, rows in enumerate(files):
        _orders(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        winback_flag_stream(spark, f"{tmp_path}/source", lines, f"{tmp_path}/state", f"{tmp_path}/flags",
                            f"{tmp_path}/checkpoint").awaitTermination()
        landed = _orders(spark, sum(files[:k + 1], []))
        assert spark_rows(read_winback_flags(spark, f"{tmp_path}/flags")) == spark_rows(winback_orders(landed, lines))


def test_a_batch_reads_the_partitions_of_its_customers(spark, tmp_path):
    landed, lines = RevisionTable(spark, f"{tmp_path}/landed", ("order_id",)), _lines(spark, range(200))
    land_orders(landed, _orders(spark, [(k, k, "2025-01-01") for k in range(100)]), lines, 0)
    mine = land_orders(landed, _orders(spark, [(150, 7, "2025-02-01")]), lines, 1)
    assert {r.order_id for r in mine.collect()} == {7, 150}
    plan = mine._jdf.queryExecution().executedPlan().toString()
    assert any("customer_part" in scan.split("]")[0] for scan in plan.split("PartitionFilters: [")[1:])


def test_a_batch_writes_one_file_for_each_customer_part(spark, tmp_path):
    landed, lines = RevisionTable(spark, f"{tmp_path}/landed", ("order_id",)), _lines(spark, range(400))
    batch = _orders(spark, [(k, k, "2025-01-01") for k in range(400)]).repartition(4)
    land_orders(landed, batch, lines, 0, parts=8)
    files = [len(list(part.glob("*.parquet"))) for part in (tmp_path / "landed" / "batch_id=0").glob("customer_part=*")]
    assert files == [1] * 8
