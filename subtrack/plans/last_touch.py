"""Last-touch attribution tables, by order and by product action."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subtrack.operators import identity as I
from subtrack.operators import last_touch as L
from subtrack.plans.orders import FLAGS_SINCE, OrderModel, order_transitions_build
from subtrack.sources.store import BatchTable, new_run_root, output_root
from subtrack.sources.tables import Tables

ORDER_KEYS = ("customer_id", "order_id_adjusted", "is_order_pending", "order_created_ts",
              "prior_order_id", "prior_order_created_ts")
# Lookback limit of the capped last-touch variant, in days.
CAPPED_LOOKBACK_DAYS = 30


class TouchModel:
    """Lazy DataFrames of the last-touch chain for one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, since: str = FLAGS_SINCE,
                 transitions: DataFrame | None = None):
        """``transitions`` may be a stored order-transitions table; by default the
        transitions are derived from the raw tables."""
        self.orders = OrderModel(spark, tables_dir, since)
        self.t = self.orders.t
        self._transitions = transitions

    @cached_property
    def persons(self) -> DataFrame:
        return L.customer_persons(self.t.identity_links, self.t.shop_orders)

    @cached_property
    def conversions(self) -> DataFrame:
        source = self._transitions if self._transitions is not None else self.orders.transitions
        return L.eligible_conversions(source)

    @cached_property
    def actions_long(self) -> DataFrame:
        return L.unpivot_transitions(self.conversions)

    def pairs(self, lookback_days: int | None = None) -> DataFrame:
        return L.touch_pairs(self.conversions, self.persons, self.t.touches,
                             ("cust_order_id",), "max_action_timestamp", lookback_days)

    def window(self) -> DataFrame:
        return self.pairs().distinct()

    def daily(self) -> DataFrame:
        return L.dedupe_daily(self.window(), ("cust_order_id",))

    def by_order(self, lookback_days: int | None = None) -> DataFrame:
        best = L.last_non_direct(self.pairs(lookback_days), self.t.attribution_sources,
                                 ("cust_order_id",))
        return (self.conversions.join(best.drop("touch_rank"), "cust_order_id", "inner")
                .select(*self.conversions.columns, *L.TOUCH_COLUMNS))

    @cached_property
    def by_action(self) -> DataFrame:
        keys = ("cust_order_id", "product_action")
        pairs = L.touch_pairs(self.actions_long, self.persons, self.t.touches, keys, "action_ts")
        best = L.last_non_direct(pairs, self.t.attribution_sources, keys)
        return (self.actions_long.join(best, list(keys), "inner")
                .select(*ORDER_KEYS, "product_action", "action_ts", "cust_order_id",
                        "touch_rank", *L.TOUCH_COLUMNS))


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and web ids that a chain of links joins, to find people with several accounts."""
    return I.identity_clusters(Tables(spark, tables_dir).identity_links, new_run_root(spark, "identity_clusters"))


def customer_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TouchModel(spark, tables_dir).persons


def eligible_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TouchModel(spark, tables_dir).conversions


def transition_actions_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TouchModel(spark, tables_dir).actions_long


def conversion_touch_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TouchModel(spark, tables_dir).window()


def daily_source_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TouchModel(spark, tables_dir).daily()


def raw_last_touch_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.raw_last_touch(TouchModel(spark, tables_dir).daily())


def last_touch_capped_lookback(spark: SparkSession, tables_dir: str,
                               max_lookback_days: int = CAPPED_LOOKBACK_DAYS) -> DataFrame:
    return TouchModel(spark, tables_dir).by_order(max_lookback_days)


def _stored_model(spark: SparkSession, tables_dir: str, root: str) -> TouchModel:
    """A touch model reading the order transitions table rebuilt under ``root``.

    The last-touch tables are built from the stored transitions, so the long
    basket and cart-edit chain runs once and later steps scan a small table.
    """
    transitions = order_transitions_build(spark, tables_dir, out_dir=f"{root}/transitions")
    return TouchModel(spark, tables_dir, transitions=transitions)


def last_touch_by_order_build(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Rebuild the last-touch-by-order table in full and return it."""
    root = out_dir or output_root(spark, "last_touch")
    return BatchTable(spark, f"{root}/last_touch_by_order").rebuild(
        _stored_model(spark, tables_dir, root).by_order())


def last_touch_by_action_build(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Rebuild the last-touch-by-product-action table in full and return it."""
    root = out_dir or output_root(spark, "last_touch")
    return BatchTable(spark, f"{root}/last_touch_by_action").rebuild(
        _stored_model(spark, tables_dir, root).by_action)


def last_touch_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.source_mix(TouchModel(spark, tables_dir).by_action)


def touch_to_order_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lag_quantiles(TouchModel(spark, tables_dir).by_order())
