"""Multi-touch attribution reports for one run's window.

A run is identified by its run date; the window starts 35 days earlier
(``rolling_35_day``) or at a given backfill date. :class:`AttributionModel`
wires the extract, cleaning, channel models and report together once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtrack.operators import attribution as A
from subtrack.operators import paths as P
from subtrack.operators import sequences as Q
from subtrack.operators.last_touch import customer_persons
from subtrack.plans.last_touch import TouchModel
from subtrack.plans.orders import RUN_DATE, lookback_start
from subtrack.sources.store import BatchTable, new_run_root
from subtrack.sources.tables import Tables


class AttributionModel:
    """Lazy DataFrames of the attribution chain for one table folder and window."""

    def __init__(self, spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                 start: str = "rolling_35_day", end: str | None = None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.run_date = run_date
        self.start = lookback_start(run_date, start)
        self.end = end

    def _until_end(self, df: DataFrame, day: str) -> DataFrame:
        return df if self.end is None else df.where(F.col(day) <= F.lit(self.end).cast("date"))

    @cached_property
    def orders(self) -> DataFrame:
        """Orders up to the last day of the window."""
        return self._until_end(self.t.shop_orders, "order_created_date")

    @cached_property
    def converting(self) -> DataFrame:
        return P.converting_path_counts(self.orders, self.t.order_touchpaths, self.start)

    @cached_property
    def regions(self) -> DataFrame:
        return P.person_regions(self.t.web_journeys, self.t.shop_orders)

    @cached_property
    def non_converting(self) -> DataFrame:
        return P.non_converting_path_counts(
            self._until_end(self.t.open_touchpaths, "last_touch_date"), self.regions, self.start)

    @cached_property
    def combined(self) -> DataFrame:
        return P.combine_path_counts(self.converting, self.non_converting)

    @cached_property
    def cleaned(self) -> DataFrame:
        return P.clean_paths(self.combined)

    @cached_property
    def modelable(self) -> DataFrame:
        return P.modelable_paths(self.cleaned)

    @cached_property
    def matrix(self) -> DataFrame:
        return A.transition_matrix(self.modelable)

    @cached_property
    def effects(self) -> DataFrame:
        return A.removal_effects(self.matrix)

    @cached_property
    def markov(self) -> DataFrame:
        return A.markov_credit(self.modelable, self.effects)

    @cached_property
    def heuristics(self) -> DataFrame:
        return A.heuristic_credits(self.modelable)

    @cached_property
    def passthrough(self) -> DataFrame:
        return P.passthrough_buckets(self.cleaned)

    @cached_property
    def report(self) -> DataFrame:
        return A.attribution_report(self.markov, self.heuristics, self.passthrough)

    @cached_property
    def skipped(self) -> DataFrame:
        return self.skipped_conversions.drop("converted")

    @cached_property
    def skipped_conversions(self) -> DataFrame:
        """The skipped slices with the conversions of each."""
        return A.skipped_slices(self.cleaned, self.modelable, self.report)

    def _store(self, name: str) -> DataFrame:
        return BatchTable(self.spark, new_run_root(self.spark, f"attribution_{name}")).rebuild(getattr(self, name))

    def store_extract(self) -> int:
        """Work the extract out once, for all that is derived from it, and count its rows."""
        self.combined = self._store("combined")
        return self.combined.count()

    def store_report(self) -> None:
        """Solve the channel models once, for all that is derived from the report."""
        self.report = self._store("report")

    def extract_check(self) -> DataFrame:
        """Row count and count sums of the extract; fails when the extract is empty."""
        agg = self.combined.agg(F.count(F.lit(1)).alias("extract_rows"),
                                F.sum("converted").alias("converted"),
                                F.sum("non_converted").alias("non_converted"))
        rows = F.col("extract_rows")
        return agg.select(
            F.when(rows == 0, F.raise_error(F.lit("attribution extract is empty")))
            .otherwise(rows).cast("long").alias("extract_rows"),
            F.coalesce(F.col("converted"), F.lit(0)).cast("long").alias("converted"),
            F.coalesce(F.col("non_converted"), F.lit(0)).cast("long").alias("non_converted"))


def _slice_credit(df: DataFrame, measure: str) -> DataFrame:
    return df.select(*P.SLICE, "unified_attribution_key", measure)


def converting_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).converting


def person_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).regions


def non_converting_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).non_converting


def combined_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).combined


def path_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).cleaned


def modelable_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).modelable


def channel_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).matrix


def channel_removal_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).effects


def markov_removal_iterative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.removal_effects_iterative(AttributionModel(spark, tables_dir).matrix)


def markov_channel_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _slice_credit(AttributionModel(spark, tables_dir).markov, "markov_conversions")


def markov_credit_simulated(spark: SparkSession, tables_dir: str, journeys: int = 100_000,
                            seed: int = 0) -> DataFrame:
    m = AttributionModel(spark, tables_dir)
    return _slice_credit(A.markov_credit(
        m.modelable, A.simulated_removal_effects(m.matrix, journeys, seed)), "markov_conversions")


def first_touch_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _slice_credit(AttributionModel(spark, tables_dir).heuristics, "first_touch_conversions")


def last_touch_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _slice_credit(AttributionModel(spark, tables_dir).heuristics, "last_touch_conversions")


def linear_touch_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _slice_credit(AttributionModel(spark, tables_dir).heuristics,
                         "linear_touch_conversions")


def passthrough_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).passthrough


def attribution_report(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                       start: str = "rolling_35_day", end: str | None = None) -> DataFrame:
    m = AttributionModel(spark, tables_dir, run_date, start, end)
    m.store_extract()
    return m.report


def channel_revenue_report(spark: SparkSession, tables_dir: str,
                           start: str = "2024-01-01") -> DataFrame:
    """Monthly order revenue credited to each channel, per region, order type and currency."""
    m = AttributionModel(spark, tables_dir, start=start)
    return A.channel_revenue(m.report, P.slice_revenue(m.orders, m.t.order_touchpaths, m.start))


def skipped_slices(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                   start: str = "rolling_35_day", end: str | None = None) -> DataFrame:
    m = AttributionModel(spark, tables_dir, run_date, start, end)
    m.store_extract()
    return m.skipped


def transition_channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly credit of each channel for every order transition, under all four models.

    Orders without any transition are the journeys that did not convert. The slices of the
    models are months and transitions here, in place of days and order types.
    """
    touch = TouchModel(spark, tables_dir)
    m = AttributionModel(spark, tables_dir)
    journeys = BatchTable(spark, new_run_root(spark, "transition_journeys")).rebuild(
        P.transition_journeys(touch.actions_long, touch.orders.flags))
    m.combined = P.journey_path_counts(journeys, touch.persons, m.t.touches)
    m.cleaned = m._store("cleaned")
    m.modelable = m._store("modelable")
    m.matrix = A.transition_probabilities(P.in_every_slice(
        A.transition_weights(m.modelable), journeys, ("from_state", "to_state"), ("weight",)))
    m.heuristics = P.in_every_slice(
        A.heuristic_credits(m.modelable), journeys, ("unified_attribution_key",), A.MEASURES[1:])
    m.passthrough = P.passthrough_buckets(m.cleaned.where("mta_order_type != ''"))
    return m.report.drop("region").withColumnsRenamed({"order_date": "month", "mta_order_type": "product_action"})


def attribution_extract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AttributionModel(spark, tables_dir).extract_check()


def approx_converting_orders_by_slice(spark: SparkSession, tables_dir: str,
                                      lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct converting orders per slice from HLL sketches.

    Sketches merge across partitions and stay exact while a slice is small.
    """
    m = AttributionModel(spark, tables_dir)
    o = (m.t.shop_orders.where((F.col("order_created_date") >= m.start)
                               & (F.col("sales_channel") == P.SALES_CHANNEL))
         .select("order_id", F.col("order_created_date").alias("order_date"),
                 F.col("unified_region").alias("region")))
    p = (m.t.order_touchpaths.where(F.col("mta_order_type").isin(*P.MODEL_ORDER_TYPES))
         .select("order_id", "mta_order_type"))
    return (o.join(p, "order_id", "inner").groupBy(*P.SLICE)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k))
                 .cast("long").alias("approx_orders")))


def collect_order_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touch paths of winback orders and first-companion orders from raw touches."""
    t = Tables(spark, tables_dir)
    ranked = Q.rank_orders(t.shop_orders).select("order_id", "customer_id", "order_created_ts",
                                                 "prior_order_created_ts")
    wb = (Q.winback_orders(t.shop_orders, t.order_lines).where("is_winback")
          .select("order_id", F.lit("winback").alias("mta_order_type")))
    comp = (Q.first_product_orders(t.shop_orders, t.order_lines)
            .select("order_id", F.lit("companion").alias("mta_order_type")))
    targets = wb.unionByName(comp).join(ranked, "order_id", "inner")
    return P.collect_order_paths(targets, customer_persons(t.identity_links, t.shop_orders),
                                 t.touches)


def collect_open_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return P.collect_open_paths(customer_persons(t.identity_links, t.shop_orders), t.shop_orders,
                                t.touches)
