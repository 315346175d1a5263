"""Retention reports built from the subscription status history.

Each function takes the session and the folder holding the raw tables and
returns a lazy DataFrame; the report parameters default to the current
reporting calendar and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.operators import retention as R
from subtrack.operators import sequences as Q
from subtrack.sources.store import BatchTable, output_root, stored_dimension
from subtrack.sources.tables import Tables

# Last reported month of the island-month series.
REPORT_MONTH = "2026-12-01"
# Day range of the subscription-grain daily report.
DAILY_FIRST, DAILY_LAST = "2024-01-01", "2026-12-27"
# Month range compared between the two retention reports.
COMPARE_FIRST, COMPARE_LAST = "2024-01-01", "2026-12-01"


def active_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.active_windows(Tables(spark, tables_dir).status_history)


def subscriber_islands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.subscriber_islands(Tables(spark, tables_dir).status_history)


def islands_without_flickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.subscriber_islands(Tables(spark, tables_dir).status_history, drop_flickers=True)


def island_months(spark: SparkSession, tables_dir: str, as_of: str = REPORT_MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.island_months(R.subscriber_islands(t.status_history), t.customer_accounts, as_of)


def subscriber_flows(spark: SparkSession, tables_dir: str, as_of: str = REPORT_MONTH) -> DataFrame:
    return R.subscriber_flows(island_months(spark, tables_dir, as_of))


def subscriber_stocks(spark: SparkSession, tables_dir: str, as_of: str = REPORT_MONTH) -> DataFrame:
    return R.subscriber_stocks(island_months(spark, tables_dir, as_of))


def churn_and_net_growth(spark: SparkSession, tables_dir: str,
                         as_of: str = REPORT_MONTH) -> DataFrame:
    return R.churn_and_growth(island_months(spark, tables_dir, as_of))


def subscriber_monthly_metrics(spark: SparkSession, tables_dir: str,
                               as_of: str = REPORT_MONTH, region: str | None = None) -> DataFrame:
    """Monthly subscriber report; pass ``region`` to serve one region only."""
    out = R.monthly_metrics(island_months(spark, tables_dir, as_of))
    if region is not None:
        out = out.where(F.col("region") == region)
    return out.select("month", "region", "opening", "new", "returning", "churned", "active",
                      "churn_rate", "net_change")


def subscriber_year_over_year(spark: SparkSession, tables_dir: str,
                              as_of: str = REPORT_MONTH) -> DataFrame:
    """Monthly subscriber report against the same month a year before."""
    return R.year_over_year(island_months(spark, tables_dir, as_of))


def tenure_band_metrics(spark: SparkSession, tables_dir: str,
                        as_of: str = REPORT_MONTH) -> DataFrame:
    return R.tenure_band_metrics(island_months(spark, tables_dir, as_of))


def quarterly_subscriber_rollup(spark: SparkSession, tables_dir: str,
                                as_of: str = REPORT_MONTH) -> DataFrame:
    out = R.period_rollup(island_months(spark, tables_dir, as_of), as_of, "quarter")
    return out.select("quarter", "region", "opening", "new", "returning", "churned",
                      "active", "churn_rate")


def validated_month_flags(spark: SparkSession, tables_dir: str,
                          as_of: str = REPORT_MONTH) -> DataFrame:
    return R.flag_validated(subscriber_monthly_metrics(spark, tables_dir, as_of)).select(
        "month", "region", "is_validated_month")


def continuity_check(spark: SparkSession, tables_dir: str, as_of: str = REPORT_MONTH) -> DataFrame:
    # Stored first: the check compares the report with itself and looks for its first month.
    return R.check_continuity(stored_dimension(subscriber_monthly_metrics(spark, tables_dir, as_of), "monthly_metrics"))


def island_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = Tables(spark, tables_dir).status_history
    return R.island_audit(h, R.subscriber_islands(h))


def daily_subscription_flows(spark: SparkSession, tables_dir: str, first_day: str = DAILY_FIRST,
                             last_day: str = DAILY_LAST) -> DataFrame:
    t = Tables(spark, tables_dir)
    return R.daily_subscription_flows(t.status_history, t.customer_accounts, first_day, last_day)


def period_subscription_flows(spark: SparkSession, tables_dir: str,
                              first_day: str = DAILY_FIRST, last_day: str = DAILY_LAST,
                              out_dir: str | None = None) -> DataFrame:
    """Weekly and monthly subscription-grain report.

    The daily, weekly and monthly tables are written as full rebuilds under
    ``out_dir`` (default: this library's folder in the session's warehouse);
    the daily table is read back so both period reports share one computation.
    """
    root = out_dir or output_root(spark, "retention_reports")
    daily = BatchTable(spark, f"{root}/daily_subscription_flows").rebuild(
        daily_subscription_flows(spark, tables_dir, first_day, last_day))
    weekly = BatchTable(spark, f"{root}/weekly_subscription_flows").rebuild(
        R.period_subscription_flows(daily, "week"))
    monthly = BatchTable(spark, f"{root}/monthly_subscription_flows").rebuild(
        R.period_subscription_flows(daily, "month"))
    return weekly.unionByName(monthly)


def retention_report_comparison(spark: SparkSession, tables_dir: str,
                                as_of: str = REPORT_MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    daily = R.daily_subscription_flows(t.status_history, t.customer_accounts,
                                       DAILY_FIRST, DAILY_LAST)
    monthly_sub = R.period_subscription_flows(daily, "month")
    return R.compare_reports(subscriber_monthly_metrics(spark, tables_dir, as_of), monthly_sub,
                             COMPARE_FIRST, COMPARE_LAST)


def subscriber_cohort_retention(spark: SparkSession, tables_dir: str,
                                as_of: str = REPORT_MONTH) -> DataFrame:
    """How many subscribers of each start month and region are active in every month after."""
    t = Tables(spark, tables_dir)
    islands = R.subscriber_islands(t.status_history)
    months = R.island_months(islands, t.customer_accounts, as_of)
    return R.cohort_retention(islands, months, t.customer_accounts, as_of)


def retention_gap_causes(spark: SparkSession, tables_dir: str, first_day: str = DAILY_FIRST,
                         last_day: str = DAILY_LAST) -> DataFrame:
    """Swaps, parallel subscriptions and flickers behind the gap between the two reports."""
    t = Tables(spark, tables_dir)
    return R.retention_gap_causes(t.status_history, t.customer_accounts, first_day, last_day)


def retention_island_rebuild(spark: SparkSession, tables_dir: str, as_of: str = REPORT_MONTH,
                             out_dir: str | None = None) -> DataFrame:
    """Rebuild the island and island-month tables in full; returns the island-months.

    Each run publishes a complete new version of both tables, so a rerun
    yields identical tables and readers never see a half-written one.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or output_root(spark, "retention")
    islands = BatchTable(spark, f"{root}/customer_active_island").rebuild(
        R.subscriber_islands(t.status_history))
    months = R.island_months(islands, t.customer_accounts, as_of)
    return BatchTable(spark, f"{root}/customer_island_month").rebuild(months)


def winback_vs_returning_overlap(spark: SparkSession, tables_dir: str,
                                 first_month: str = COMPARE_FIRST,
                                 last_month: str = REPORT_MONTH) -> DataFrame:
    """Monthly overlap of status-based returning and order-based winback customers."""
    t = Tables(spark, tables_dir)
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    ret = (island_months(spark, tables_dir, last_month).where("is_returning")
           .select("month", "customer_id").distinct()
           .withColumn("is_ret", F.lit(True)))
    wb = (Q.winback_orders(t.shop_orders, t.order_lines).where("is_winback")
          .select(F.trunc("order_created_ts", "month").alias("month"), "customer_id").distinct()
          .withColumn("is_wb", F.lit(True)))
    both = ret.join(wb, ["month", "customer_id"], "full").where(F.col("month").between(lo, hi))
    return (both.groupBy("month").agg(
        F.count_if(F.col("is_ret")).cast("long").alias("returning_customers"),
        F.count_if(F.col("is_wb")).cast("long").alias("winback_customers"),
        F.count_if(F.col("is_ret") & F.col("is_wb")).cast("long").alias("both_customers"))
        .where((F.col("returning_customers") > 0) | (F.col("winback_customers") > 0)))
