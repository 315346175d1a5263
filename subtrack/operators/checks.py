"""Reconciliation of attributed conversions with raw orders, and input audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtrack.operators import paths as P

RECON_KEYS = ("mta_order_type", "year", "month")
TOLERANCE = 1e-6


def _typed_orders(winbacks: DataFrame, first_companion: DataFrame) -> DataFrame:
    """Winback orders and first companion orders; one order can be both."""
    return (winbacks.where("is_winback").select("order_id", F.lit("winback").alias("mta_order_type"))
            .unionByName(first_companion.select("order_id", F.lit("companion").alias("mta_order_type"))))


def raw_monthly_orders(orders: DataFrame, winbacks: DataFrame, first_companion: DataFrame,
                       start, region: str = "NA", sales_channel: str = "DTC") -> DataFrame:
    """Distinct raw winback and first-companion orders per type and month.

    One order can count under both types.
    """
    o = (orders.where((F.col("order_created_date") >= start)
                      & (F.col("unified_region") == region)
                      & (F.col("sales_channel") == sales_channel))
         .select("order_id", "order_created_date"))
    j = o.join(_typed_orders(winbacks, first_companion), "order_id", "inner")
    return (j.groupBy("mta_order_type",
                      F.year("order_created_date").alias("year"),
                      F.month("order_created_date").alias("month"))
            .agg(F.count_distinct("order_id").cast("long").alias("raw_orders")))


def gap_orders(orders: DataFrame, winbacks: DataFrame, first_companion: DataFrame, order_paths: DataFrame,
               start, region: str = "NA", sales_channel: str = P.SALES_CHANNEL) -> DataFrame:
    """Orders that attribution counts more or less often than the raw order count does.

    One row per order and order type. An order counts once for each of its distinct paths
    in attribution, and once in the raw count if it is a winback or first companion order.
    ``cause`` tells why the two differ: the order is no such order, has several paths, has
    its path under another order type, or has no path.
    """
    keys = ("order_id", "mta_order_type", "order_date")
    scope = orders.where((F.col("order_created_date") >= start) & (F.col("unified_region") == region)
                         & (F.col("sales_channel") == sales_channel))
    raw = (scope.select("order_id", F.col("order_created_date").alias("order_date"))
           .join(_typed_orders(winbacks, first_companion), "order_id")
           .select(*keys, F.lit(1).alias("raw"), F.lit(None).alias("path")))
    attributed = P.converting_orders(scope, order_paths, start).select(
        *keys, F.lit(0), F.struct(P.KEY_PATH, P.CHANNEL_PATH))
    counts = raw.union(attributed).groupBy(*keys).agg(
        F.max("raw").cast("long").alias("raw_orders"), F.count_distinct("path").alias("attributed"))
    gaps = counts.where("raw_orders != attributed")
    known = order_paths.select("order_id", F.lit(True).alias("_known")).distinct()
    cause = (F.when(F.col("raw_orders") == 0, "not_raw").when(F.col("attributed") > 1, "several_paths")
             .when(F.col("_known"), "other_type").otherwise("no_path"))
    return gaps.join(known, "order_id", "left").select(
        *keys, "raw_orders", "attributed", (F.col("attributed") - F.col("raw_orders")).alias("difference"),
        cause.alias("cause"))


def attributed_monthly(report: DataFrame, region: str = "NA") -> DataFrame:
    """Markov conversions of one region per type and month, passthrough rows included."""
    return (report.where(F.col("region") == region)
            .groupBy("mta_order_type", F.year("order_date").alias("year"),
                     F.month("order_date").alias("month"))
            .agg(F.sum("markov_conversions").alias("markov_conversions")))


def reconcile(attributed: DataFrame, raw: DataFrame, how: str = "inner",
              tolerance: float = TOLERANCE) -> DataFrame:
    """Attributed against raw per type and month; ``pct_diff`` rounds half to even."""
    j = attributed.join(raw, list(RECON_KEYS), how)
    diff = F.col("markov_conversions") - F.col("raw_orders")
    return j.select(
        *RECON_KEYS, "markov_conversions", "raw_orders", diff.alias("diff"),
        F.bround(F.try_divide(diff, F.col("raw_orders")) * 100, 2).alias("pct_diff"),
        F.coalesce(F.abs(diff) > tolerance, F.lit(False)).alias("is_discrepancy"))


def review_outcomes(recon: DataFrame) -> DataFrame:
    """Reconciliation rows with one overall status and a message line each.

    The overall status is a scalar subquery over the reconciliation, so no
    window gathers the rows into one partition.
    """
    any_gap = recon.select(F.coalesce(F.bool_or("is_discrepancy"), F.lit(False))).scalar()
    status = F.when(any_gap, F.lit("warning")).otherwise(F.lit("ok"))
    line = F.format_string(
        "%04d-%02d  %s  markov: %s  raw: %s  diff: %s", F.col("year"), F.col("month"),
        F.col("mta_order_type"), F.format_number(F.round("markov_conversions", 0), 0),
        F.format_number(F.col("raw_orders").cast("double"), 0),
        F.concat(F.when(F.col("diff") >= 0, F.lit("+")).otherwise(F.lit("")),
                 F.format_number(F.round("diff", 0), 0)))
    return recon.select("*", status.alias("run_status"), line.alias("line"))


def table_audit(name: str, df: DataFrame) -> DataFrame:
    """Rows, repeated rows, repeated first-column values and NULL first keys of one table."""
    first = df.columns[0]
    rows = F.count(F.lit(1))
    base = df.agg(rows.alias("rows"), F.count_distinct(first).alias("_dk"),
                  F.count_if(F.col(first).isNull()).alias("null_first_keys"),
                  F.max(F.col(first).isNull().cast("int")).alias("_has_null"))
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    return base.select(
        F.lit(name).alias("table_name"), F.col("rows").cast("long"),
        (F.col("rows") - distinct_rows).cast("long").alias("repeated_rows"),
        (F.col("rows") - F.col("_dk") - F.coalesce(F.col("_has_null"), F.lit(0)))
        .cast("long").alias("repeated_first_keys"),
        F.col("null_first_keys").cast("long"))
