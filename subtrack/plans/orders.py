"""Order sequence and transition reports built from orders, lines and cart edits.

:class:`OrderModel` wires the operators together once per table folder; the
module-level functions are the reports, each taking ``(spark, tables_dir)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.functions.columns import MODES
from subtrack.operators import sequences as Q
from subtrack.operators import transitions as X
from subtrack.sources.store import BatchTable, output_root, stored_dimension
from subtrack.sources.tables import Tables

# Reporting cutoff of the order flags: orders placed on or after this instant.
FLAGS_SINCE = "2024-08-01 00:00:00"
# Run date of the weekly attribution job and its default look-back.
RUN_DATE = "2026-12-28"
LOOKBACK_DAYS = 35


class OrderModel:
    """Lazy DataFrames of the order-transition chain for one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, since: str = FLAGS_SINCE,
                 strict_actions: bool = False):
        self.t = Tables(spark, tables_dir)
        self.since = since
        self.strict_actions = strict_actions

    @cached_property
    def ranked(self) -> DataFrame:
        return Q.rank_orders(self.t.shop_orders)

    @cached_property
    def assigned(self) -> DataFrame:
        return Q.assign_actions(self.t.subscription_actions, self.ranked)

    @cached_property
    def families(self) -> DataFrame:
        return stored_dimension(X.variant_families(self.t.order_lines), "variant_families")

    @cached_property
    def baskets(self) -> DataFrame:
        return X.order_baskets(self.t.order_lines, self.families)

    @cached_property
    def pairs(self) -> DataFrame:
        return X.basket_pairs(self.t.shop_orders, self.baskets)

    @cached_property
    def flagged(self) -> DataFrame:
        return X.add_transition_flags(self.pairs)

    @cached_property
    def flags(self) -> DataFrame:
        return X.order_flags(self.pairs, self.since)

    @cached_property
    def labeled(self) -> DataFrame:
        return X.label_actions(self.assigned, self.families)

    @cached_property
    def placed_actions(self) -> DataFrame:
        return X.placed_order_actions(self.flags, self.labeled)

    @cached_property
    def placed_times(self) -> DataFrame:
        return X.placed_transition_times(self.placed_actions, self.strict_actions)

    @cached_property
    def pending_flags(self) -> DataFrame:
        labeled = X.label_actions(self.assigned, self.families,
                                  keep=("prior_order_id", "prior_order_created_ts"))
        return X.pending_order_flags(labeled, self.baskets)

    @cached_property
    def pending_times(self) -> DataFrame:
        return X.pending_transition_times(self.pending_flags)

    @cached_property
    def transitions(self) -> DataFrame:
        return X.order_transitions(self.placed_times, self.pending_times)

    @cached_property
    def winbacks(self) -> DataFrame:
        return Q.winback_orders(self.t.shop_orders, self.t.order_lines)

    @cached_property
    def first_companion(self) -> DataFrame:
        return Q.first_product_orders(self.t.shop_orders, self.t.order_lines)


def ranked_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).ranked


def assign_actions_to_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).assigned


def winback_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).winbacks


def engagement_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.engagement_periods(OrderModel(spark, tables_dir).winbacks)


def first_companion_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).first_companion


def variant_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).families


def order_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).baskets


def order_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).pairs


def _flag_report(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    return OrderModel(spark, tables_dir).flagged.select(
        "order_id", *[f"{rule}_{m}" for m in MODES])


def upsell_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_report(spark, tables_dir, "upsell")


def downgrade_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_report(spark, tables_dir, "downgrade")


def core_cross_sell_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_report(spark, tables_dir, "core_cross_sell")


def companion_cross_sell_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flag_report(spark, tables_dir, "companion_cross_sell")


def order_flags(spark: SparkSession, tables_dir: str, since: str = FLAGS_SINCE) -> DataFrame:
    return OrderModel(spark, tables_dir, since).flags


def labeled_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).labeled


def placed_order_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).placed_actions


def placed_transition_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).placed_times


def pending_order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).pending_flags


def pending_transition_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir).pending_times


def announced_transition_outcomes(spark: SparkSession, tables_dir: str, since: str = FLAGS_SINCE) -> DataFrame:
    """Which transitions announced by cart edits the next order brought, and which came unannounced."""
    m = OrderModel(spark, tables_dir, since)
    return X.announced_outcomes(m.flags, m.labeled)


def order_transitions_strict_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OrderModel(spark, tables_dir, strict_actions=True).transitions


def transition_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.transition_counts_by_month(OrderModel(spark, tables_dir).flags)


def order_transitions_build(spark: SparkSession, tables_dir: str, since: str = FLAGS_SINCE,
                            out_dir: str | None = None) -> DataFrame:
    """Rebuild the order flags and order transitions tables; returns the transitions.

    The flags table is stored first and the transitions are computed from
    the stored flags, so the basket chain runs once.
    """
    root = out_dir or output_root(spark, "transitions")
    m = OrderModel(spark, tables_dir, since)
    flags = BatchTable(spark, f"{root}/customer_order_flags").rebuild(m.flags)
    placed = X.placed_transition_times(X.placed_order_actions(flags, m.labeled))
    out = X.order_transitions(placed, m.pending_times)
    return BatchTable(spark, f"{root}/order_transitions").rebuild(out)


def lookback_start(run_date: str = RUN_DATE, start: str = "rolling_35_day"):
    """First day of a run's attribution window: run date minus 35 days, or a given date."""
    if start == "rolling_35_day":
        return F.date_sub(F.lit(run_date).cast("date"), LOOKBACK_DAYS)
    return F.lit(start).cast("date")


def lookback(df: DataFrame, date_col: str, run_date: str = RUN_DATE,
             start: str = "rolling_35_day", end: str | None = None) -> DataFrame:
    """Rows of the attribution window, filtered on the bare date column so the
    filter reaches the scan (and partition pruning where the table is partitioned)."""
    out = df.where(F.col(date_col) >= lookback_start(run_date, start))
    if end is not None:
        out = out.where(F.col(date_col) <= F.lit(end).cast("date"))
    return out


def lookback_orders(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                    start: str = "rolling_35_day", end: str | None = None) -> DataFrame:
    return lookback(Tables(spark, tables_dir).shop_orders, "order_created_date", run_date,
                    start, end)

