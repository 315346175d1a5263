"""Portfolio cross-sell: a new product line against everything the customer held.

Unlike the order transitions, which compare consecutive baskets in one mode,
this model compares an order (or a pending cart edit) with the product lines
of every earlier order of the customer, in either mode. Lines are ``core``
(a qualified, non-gift core product) and ``companion`` (a non-gift companion
product).

All joins here are equi-joins. Cart edits strictly between a customer's
prior order and an order are exactly the edits tied to that order and made
before its time, so the interval pairing joins on the tied order id instead
of comparing every edit with every order. Pending edits come after all of
their customer's orders, so the "latest earlier order" is found with a
per-customer aggregate rather than a ranked range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtrack.functions.columns import (
    ACTION_TYPE, ADDED, GIFT, LINE_TYPE, MODES, PORTFOLIO_FLAGS, any_of, distinct_time_count,
    false_if_null, latest_time, ts_flag_columns)
from subtrack.operators.sequences import running_counts

LINES = ("core", "companion")
PORTFOLIO_KEYS = ("order_id", "customer_id", "order_created_ts", "is_order_pending",
                  "prior_order_id", "prior_order_created_ts")


def _not_gift() -> Column:
    return F.col("line_item_purchase_type") != GIFT


def product_line_map(lines: DataFrame) -> DataFrame:
    """Distinct variant-to-line flags over all lines, gifts and unqualified lines included."""
    core = false_if_null(F.col("is_core") & F.col("is_qualified_product") & _not_gift())
    comp = false_if_null(F.col("is_companion") & _not_gift())
    return lines.select("product_variant_id", core.alias("is_core_line"),
                        comp.alias("is_companion_line")).distinct()


def order_portfolios(ranked: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of each order by mode, lines held before it, and four cross-sell flags."""
    core = false_if_null(F.col("is_core") & F.col("is_qualified_product") & _not_gift())
    comp = false_if_null(F.col("is_companion") & _not_gift())
    kinds = {"core": core, "companion": comp}
    agg = lines.groupBy("order_id").agg(*[
        F.bool_or(kinds[ln] & false_if_null(F.col("line_item_purchase_type") == LINE_TYPE[m]))
        .alias(f"{ln}_{m}") for ln in LINES for m in MODES])
    j = ranked.join(agg, "order_id", "left")
    cur = {f"{ln}_{m}": false_if_null(F.col(f"{ln}_{m}")) for ln in LINES for m in MODES}
    j = j.select("order_id", "customer_id", "order_created_ts", "order_rank", "prior_order_id",
                 "prior_order_created_ts", *[c.alias(n) for n, c in cur.items()])
    # Lines held before an order: a running count of orders holding the line,
    # split by day (see sequences.running_count), minus the order itself.
    for ln in LINES:
        j = j.withColumn(f"_has_{ln}", F.col(f"{ln}_otp") | F.col(f"{ln}_sub"))
    j = running_counts(j, "customer_id", "order_created_ts", "order_id",
                       {f"_n_{ln}": f"_has_{ln}" for ln in LINES})
    for ln in LINES:
        j = j.withColumn(f"_held_{ln}",
                         (F.col(f"_n_{ln}") - F.col(f"_has_{ln}").cast("int")) > 0)
    flags = []
    for m in MODES:
        flags.append((F.col(f"core_{m}") & ~F.col("_held_core") & F.col("_held_companion"))
                     .alias(f"core_cross_sell_{m}"))
    for m in MODES:
        flags.append((F.col(f"companion_{m}") & ~F.col("_held_companion") & F.col("_held_core"))
                     .alias(f"companion_cross_sell_{m}"))
    return j.select(
        "order_id", "customer_id", "order_created_ts", "prior_order_id", "prior_order_created_ts",
        F.struct(*[F.col(f"{ln}_{m}") for ln in LINES for m in MODES]).alias("current_portfolio"),
        F.struct(F.col("_held_core").alias("core_product"),
                 F.col("_held_companion").alias("companion_product")).alias("prior_portfolio"),
        *flags)


def label_line_actions(assigned: DataFrame, line_map: DataFrame) -> DataFrame:
    """Cart edits with one verb column per product line (NULL for other products)."""
    j = assigned.join(line_map, "product_variant_id", "left")
    return j.select(
        "action_id", "customer_id", "order_id_adjusted", "is_order_pending", "order_type",
        "action_created_ts",
        F.when(F.col("is_core_line"), F.col("action")).alias("core_action"),
        F.when(F.col("is_companion_line"), F.col("action")).alias("companion_action"))


def actions_between_orders(portfolios: DataFrame, labeled: DataFrame) -> DataFrame:
    """Each order paired with the placed-order edits made strictly since its prior order."""
    e = (labeled.where(~F.col("is_order_pending"))
         .select(F.col("order_id_adjusted").alias("order_id"), "customer_id", "action_id",
                 "action_created_ts", "order_type", "core_action", "companion_action"))
    o = portfolios.select("order_id", "customer_id", "order_created_ts", "prior_order_id",
                          "prior_order_created_ts", *PORTFOLIO_FLAGS)
    j = o.join(e, ["order_id", "customer_id"], "inner").where(
        (F.col("prior_order_created_ts") < F.col("action_created_ts"))
        & (F.col("action_created_ts") < F.col("order_created_ts")))
    return j.select("order_id", "customer_id", "order_created_ts", "prior_order_id",
                    "prior_order_created_ts", *PORTFOLIO_FLAGS, "action_id", "action_created_ts",
                    "order_type", "core_action", "companion_action")


def _line_of(flag: str) -> str:
    return "core" if flag.startswith("core") else "companion"


def _mode_of(flag: str) -> str:
    return flag.rsplit("_", 1)[1]


def placed_cross_sell_times(pairs: DataFrame) -> DataFrame:
    """Per true flag, the latest of: the edit time if it adds that line in that mode,
    otherwise the order time.

    Edits precede their order, so one non-qualifying edit makes the order
    time the latest contribution.
    """
    keys = ["order_id", "customer_id", "order_created_ts", "prior_order_id",
            "prior_order_created_ts", *PORTFOLIO_FLAGS]
    times = []
    for f in PORTFOLIO_FLAGS:
        adds = (F.col(f"{_line_of(f)}_action") == ADDED) & (
            F.col("order_type") == ACTION_TYPE[_mode_of(f)])
        contrib = (F.when(F.col(f) & false_if_null(adds), F.col("action_created_ts"))
                   .when(F.col(f), F.col("order_created_ts")))
        times.append(F.max(contrib).alias(f"{f}_ts"))
    agg = pairs.groupBy(*keys).agg(*times)
    return agg.select("order_id", "customer_id", "order_created_ts",
                      F.lit(False).alias("is_order_pending"), "prior_order_id",
                      "prior_order_created_ts", *PORTFOLIO_FLAGS, *ts_flag_columns(PORTFOLIO_FLAGS))


def portfolio_as_of_action(labeled: DataFrame, portfolios: DataFrame) -> DataFrame:
    """For each pending edit, the customer's latest order before it and the lines held then.

    Among all (edit, earlier order) pairs of a customer only the orders at the
    latest such order time are kept (ties keep all), so an edit made before
    that order drops out; an edit with no earlier order at all stays once
    with NULL prior columns and nothing held.
    """
    pend = labeled.where(F.col("is_order_pending")).select(
        "action_id", "customer_id", "order_id_adjusted", "action_created_ts", "order_type",
        "core_action", "companion_action")
    o = portfolios.select(
        "customer_id", F.col("order_id").alias("prior_order_id"),
        F.col("order_created_ts").alias("prior_order_created_ts"),
        (F.col("current_portfolio.core_otp") | F.col("current_portfolio.core_sub")
         | F.col("prior_portfolio.core_product")).alias("_core"),
        (F.col("current_portfolio.companion_otp") | F.col("current_portfolio.companion_sub")
         | F.col("prior_portfolio.companion_product")).alias("_companion"))
    last_edit = pend.groupBy("customer_id").agg(F.max("action_created_ts").alias("_last_edit"))
    cand = o.join(last_edit, "customer_id", "inner").where(
        F.col("prior_order_created_ts") < F.col("_last_edit"))
    latest_ts = cand.groupBy("customer_id").agg(F.max("prior_order_created_ts").alias("_latest"),
                                                F.min("prior_order_created_ts").alias("_first"))
    kept = cand.join(latest_ts, "customer_id", "inner").where(
        F.col("prior_order_created_ts") == F.col("_latest")).drop("_last_edit", "_first")
    p = pend.join(latest_ts.select("customer_id", "_first"), "customer_id", "left")
    has_earlier = F.col("_first").isNotNull() & (F.col("_first") < F.col("action_created_ts"))
    paired = (p.where(has_earlier).join(kept.drop("_latest"), "customer_id", "inner")
              .where(F.col("prior_order_created_ts") < F.col("action_created_ts")))
    lone = (p.where(~has_earlier)
            .withColumn("prior_order_id", F.lit(None).cast("long"))
            .withColumn("prior_order_created_ts", F.lit(None).cast("timestamp_ntz"))
            .withColumn("_core", F.lit(False)).withColumn("_companion", F.lit(False)))
    cols = ["action_id", "customer_id", "order_id_adjusted", "action_created_ts", "order_type",
            "core_action", "companion_action", "prior_order_id", "prior_order_created_ts"]
    held = F.struct(false_if_null(F.col("_core")).alias("core_product"),
                    false_if_null(F.col("_companion")).alias("companion_product")).alias("held")
    return paired.select(*cols, held).unionByName(lone.select(*cols, held))


def pending_cross_sell_flags(as_of: DataFrame) -> DataFrame:
    """Cross-sell flags of pending edits that add a product line."""
    adds = as_of.where(any_of(F.col("core_action") == ADDED, F.col("companion_action") == ADDED))
    held_core, held_comp = F.col("held.core_product"), F.col("held.companion_product")
    flags = []
    for m in MODES:
        mode = F.col("order_type") == ACTION_TYPE[m]
        flags.append(false_if_null((F.col("core_action") == ADDED) & mode & ~held_core & held_comp)
                     .alias(f"core_cross_sell_{m}"))
    for m in MODES:
        mode = F.col("order_type") == ACTION_TYPE[m]
        flags.append(false_if_null((F.col("companion_action") == ADDED) & mode & ~held_comp
                                   & held_core).alias(f"companion_cross_sell_{m}"))
    return adds.select(
        F.col("order_id_adjusted").alias("order_id"), "customer_id",
        F.lit(None).cast("timestamp_ntz").alias("order_created_ts"),
        F.lit(True).alias("is_order_pending"), "prior_order_id", "prior_order_created_ts",
        "action_created_ts", *flags).distinct()


# Decision-time aggregate per pending flag: the latest edit, except the earliest
# for companion cross-sell in one-time mode.
PENDING_TIME_AGG = {"core_cross_sell_otp": "max", "core_cross_sell_sub": "max",
                    "companion_cross_sell_otp": "min", "companion_cross_sell_sub": "max"}


def pending_cross_sell_times(flags: DataFrame) -> DataFrame:
    keys = [*PORTFOLIO_KEYS, *PORTFOLIO_FLAGS]
    aggs = []
    for f in PORTFOLIO_FLAGS:
        fn = F.max if PENDING_TIME_AGG[f] == "max" else F.min
        aggs.append(fn(F.when(F.col(f), F.col("action_created_ts"))).alias(f"{f}_ts"))
    return flags.groupBy(*keys).agg(*aggs)


def cross_sell_changes(transitions: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Cross-sells of each order under the prior-order and the portfolio definition.

    ``transitions`` comes from the order transitions table, ``portfolio`` from the
    portfolio cross-sell table. ``change`` tells whether the portfolio definition drops
    a cross-sell, finds a new one, moves its decision time, or keeps it as it was.
    """
    keys = ("customer_id", "order_id", "is_order_pending", "cross_sell")

    def long(table: DataFrame, name: str) -> DataFrame:
        held = F.explode(F.filter(F.array(*[
            F.struct(F.lit(f).alias("cross_sell"), F.col(f).alias("held"), F.col(f"{f}_ts").alias("ts"))
            for f in PORTFOLIO_FLAGS]), lambda c: c["held"]))
        found = table.select("customer_id", "order_id", "is_order_pending", held.alias("c"))
        none = F.lit(None).cast("timestamp_ntz")
        return found.select(*keys[:3], "c.cross_sell", F.lit(name).alias("source"), *[
            (F.col("c.ts") if side == name else none).alias(f"{side}_ts") for side in ("transition", "portfolio")])

    both = long(transitions.withColumnRenamed("order_id_adjusted", "order_id"), "transition").unionByName(
        long(portfolio, "portfolio"))
    found = both.groupBy(*keys).agg(
        F.max("transition_ts").alias("transition_ts"), F.max("portfolio_ts").alias("portfolio_ts"),
        F.bool_or(F.col("source") == "transition").alias("before"),
        F.bool_or(F.col("source") == "portfolio").alias("after"))
    change = (F.when(~F.col("after"), F.lit("dropped")).when(~F.col("before"), F.lit("new"))
              .when(~F.col("transition_ts").eqNullSafe(F.col("portfolio_ts")), F.lit("retimed"))
              .otherwise(F.lit("same")))
    return found.select(*keys, "transition_ts", "portfolio_ts", change.alias("change"))


def portfolio_cross_sell(placed: DataFrame, pending: DataFrame) -> DataFrame:
    """Placed and pending branches collapsed on the six order columns, with summaries."""
    u = placed.unionByName(pending)
    ts_cols = ts_flag_columns(PORTFOLIO_FLAGS)
    agg = u.groupBy(*PORTFOLIO_KEYS).agg(*[F.bool_or(f).alias(f) for f in PORTFOLIO_FLAGS],
                                         *[F.max(t).alias(t) for t in ts_cols])
    return agg.select(*PORTFOLIO_KEYS, *PORTFOLIO_FLAGS, *ts_cols,
                      distinct_time_count(ts_cols).alias("unique_action_ts_count"),
                      latest_time(ts_cols).alias("max_action_timestamp"))
