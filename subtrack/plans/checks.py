"""Data checks and reconciliation reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.operators import checks as C
from subtrack.plans.attribution import AttributionModel
from subtrack.plans.orders import RUN_DATE, OrderModel
from subtrack.plans.weekly import reconciliation
from subtrack.sources.tables import SCHEMAS, Tables


def raw_monthly_orders(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                       start: str = "rolling_35_day") -> DataFrame:
    m = AttributionModel(spark, tables_dir, run_date, start)
    o = OrderModel(spark, tables_dir)
    return C.raw_monthly_orders(o.t.shop_orders, o.winbacks, o.first_companion, m.start)


def attributed_monthly(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return C.attributed_monthly(AttributionModel(spark, tables_dir, run_date).report)


def attribution_reconciliation(spark: SparkSession, tables_dir: str,
                               run_date: str = RUN_DATE) -> DataFrame:
    m = AttributionModel(spark, tables_dir, run_date)
    return reconciliation(spark, tables_dir, m.report, run_date)


def attribution_gap_orders(spark: SparkSession, tables_dir: str, start: str = "2024-01-01") -> DataFrame:
    """Orders that the channel attribution and the count of raw orders treat differently, with the cause."""
    o = OrderModel(spark, tables_dir)
    return C.gap_orders(o.t.shop_orders, o.winbacks, o.first_companion, o.t.order_touchpaths, start)


def monthly_channel_credit_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly channel credit per region and order type from the published daily table."""
    p = Tables(spark, tables_dir).published_attribution
    return (p.groupBy(F.trunc("order_date", "month").alias("month"), "region", "mta_order_type",
                      "unified_attribution_key")
            .agg(*[F.sum(m).alias(m) for m in ("markov_conversions", "first_touch_conversions",
                                                "last_touch_conversions",
                                                "linear_touch_conversions")]))


def raw_input_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every raw table with its declared schema (failing on a mismatch) and count
    rows, repeated rows, repeated first-column values and NULL first keys."""
    t = Tables(spark, tables_dir)
    parts = [C.table_audit(name, getattr(t, name)) for name in SCHEMAS]
    return reduce(DataFrame.unionByName, parts)
