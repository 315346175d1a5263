"""Portfolio cross-sell reports for placed and pending orders."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from subtrack.operators import portfolio as X
from subtrack.plans.orders import OrderModel, order_transitions_build
from subtrack.sources.store import BatchTable, output_root, stored_dimension


class PortfolioModel:
    """Lazy DataFrames of the portfolio cross-sell chain for one table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.orders = OrderModel(spark, tables_dir)
        self.t = self.orders.t

    @cached_property
    def line_map(self) -> DataFrame:
        return stored_dimension(X.product_line_map(self.t.order_lines), "product_lines")

    @cached_property
    def portfolios(self) -> DataFrame:
        return X.order_portfolios(self.orders.ranked, self.t.order_lines)

    @cached_property
    def labeled(self) -> DataFrame:
        return X.label_line_actions(self.orders.assigned, self.line_map)

    @cached_property
    def between(self) -> DataFrame:
        return X.actions_between_orders(self.portfolios, self.labeled)

    @cached_property
    def placed_times(self) -> DataFrame:
        return X.placed_cross_sell_times(self.between)

    @cached_property
    def as_of(self) -> DataFrame:
        return X.portfolio_as_of_action(self.labeled, self.portfolios)

    @cached_property
    def pending_flags(self) -> DataFrame:
        return X.pending_cross_sell_flags(self.as_of)

    @cached_property
    def pending_times(self) -> DataFrame:
        return X.pending_cross_sell_times(self.pending_flags)

    @cached_property
    def cross_sell(self) -> DataFrame:
        return X.portfolio_cross_sell(self.placed_times, self.pending_times)


def product_line_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PortfolioModel(spark, tables_dir).line_map


def order_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PortfolioModel(spark, tables_dir).portfolios


def actions_between_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PortfolioModel(spark, tables_dir).between


def placed_cross_sell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PortfolioModel(spark, tables_dir).placed_times


def portfolio_as_of_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PortfolioModel(spark, tables_dir).as_of


def pending_cross_sell_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PortfolioModel(spark, tables_dir).pending_flags


def pending_cross_sell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PortfolioModel(spark, tables_dir).pending_times


def cross_sell_definition_changes(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Which cross-sells change when the portfolio definition replaces the prior-order one.

    Both tables are rebuilt first, so that the comparison reads stored rows.
    """
    return X.cross_sell_changes(order_transitions_build(spark, tables_dir, out_dir=out_dir),
                                portfolio_cross_sell_build(spark, tables_dir, out_dir=out_dir))


def portfolio_cross_sell_build(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Rebuild the portfolio cross-sell table in full and return the whole table."""
    root = out_dir or output_root(spark, "portfolio")
    return BatchTable(spark, f"{root}/portfolio_cross_sell").rebuild(
        PortfolioModel(spark, tables_dir).cross_sell)
