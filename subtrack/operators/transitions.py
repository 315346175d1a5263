"""Order transitions: upsell, downgrade and cross-sell between consecutive orders,
and the time the customer decided each one.

Products fall into three families: *base* and *premium* (together *core*)
and *companion*. An order's basket holds six booleans, family x mode, where
the mode is one-time (``otp``) or subscription (``sub``). Each transition
compares the current basket with the prior order's basket in the same mode:

============================  ======================================================
transition                    rule (cur = this order, prior = previous order)
============================  ======================================================
upsell                        cur.premium and not prior.premium and prior.base
downgrade                     cur.base and not prior.base and prior.premium
core cross-sell               cur.core and not prior.core and prior.companion
companion cross-sell          cur.companion and not prior.companion and prior.core
============================  ======================================================

A NULL anywhere makes a flag false. Decision times come from the cart edits
tied to each order (placed orders) or still waiting for one (pending orders).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtrack.functions.columns import (
    ACTION_TYPE, ADDED, LINE_TYPE, MODES, TRANSITION_FLAGS, all_of, any_of,
    distinct_time_count, false_if_null, latest_time, ts_flag_columns)
from subtrack.operators.sequences import qualified_line, sequence_links

# Flavors of a full-size core product that make it a base or a premium product.
BASE_FLAVORS = ("Original",)
PREMIUM_FLAVORS = ("Citrus", "Tropical", "Berry")
FAMILIES = ("base", "premium", "companion")
BASKET_FIELDS = tuple(f"{f}_{m}" for f in FAMILIES for m in MODES)
ORDER_KEYS = ("customer_id", "order_id_adjusted", "is_order_pending", "order_created_ts",
              "prior_order_id", "prior_order_created_ts")


@dataclass(frozen=True)
class Rule:
    """A transition: which families the order gains, lacked before and held before."""
    name: str
    gained: tuple[str, ...]
    absent_before: tuple[str, ...]
    held_before: tuple[str, ...]


RULES = (
    Rule("upsell", ("premium",), ("premium",), ("base",)),
    Rule("downgrade", ("base",), ("base",), ("premium",)),
    Rule("core_cross_sell", ("base", "premium"), ("base", "premium"), ("companion",)),
    Rule("companion_cross_sell", ("companion",), ("companion",), ("base", "premium")),
)


def variant_families(lines: DataFrame) -> DataFrame:
    """Distinct variant-to-family flags from qualified, non-gift lines.

    A variant whose lines disagree (for example a lost flavor) keeps several rows.
    """
    core = false_if_null(F.col("is_full_size_core"))
    flavor = F.col("flavor")
    return (lines.where(qualified_line())
            .select("product_variant_id",
                    (core & (flavor.isNull() | flavor.isin(*BASE_FLAVORS))).alias("is_base"),
                    (core & false_if_null(flavor.isin(*PREMIUM_FLAVORS))).alias("is_premium"),
                    false_if_null(F.col("is_full_size_companion")).alias("is_companion"))
            .distinct())


def order_baskets(lines: DataFrame, families: DataFrame) -> DataFrame:
    """Six family x mode booleans per order over its qualified lines (gifts included).

    The family map is small (variants x a few flag combinations) and is
    joined where the planner finds it small enough to broadcast.
    """
    q = (lines.where(F.col("is_qualified_product") == F.lit(True))
         .select("order_id", "product_variant_id", "line_item_purchase_type"))
    j = q.join(families, "product_variant_id", "left")
    fields = []
    for fam in FAMILIES:
        for mode in MODES:
            hit = (F.col("line_item_purchase_type") == LINE_TYPE[mode]) & F.col(f"is_{fam}")
            fields.append(F.bool_or(false_if_null(hit)).alias(f"{fam}_{mode}"))
    agg = j.groupBy("order_id").agg(*fields)
    return agg.select("order_id", F.struct(*BASKET_FIELDS).alias("basket"))


def basket_pairs(orders: DataFrame, baskets: DataFrame) -> DataFrame:
    """Each order, ranked within its customer, with its own basket and its prior order's basket.

    The basket is joined once and handed on to the next order by the ranking.
    """
    held = orders.select("customer_id", "order_id", "order_created_ts").join(
        baskets.withColumnRenamed("basket", "current_basket"), "order_id", "left")
    ranked = sequence_links(held, "customer_id", "order_created_ts", "order_id",
                            ("order_id", "order_created_ts", "current_basket"))
    return ranked.select(
        "customer_id", "order_id", "order_created_ts", F.col("seq_rank").alias("order_rank"),
        F.col("prev_order_id").alias("prior_order_id"), F.col("prev_order_created_ts").alias("prior_order_created_ts"),
        "current_basket", F.col("prev_current_basket").alias("prior_basket"))


def _fam(basket: str, fam: str, mode: str) -> Column:
    return F.col(f"{basket}.{fam}_{mode}")


def _any_fam(basket: str, fams: tuple[str, ...], mode: str) -> Column:
    c = _fam(basket, fams[0], mode)
    for f in fams[1:]:
        c = c | _fam(basket, f, mode)
    return c


def transition_flag(rule: Rule, mode: str, cur: str = "current_basket",
                    prior: str = "prior_basket") -> Column:
    """The rule's flag for one mode; a NULL basket or field gives false."""
    return all_of(_any_fam(cur, rule.gained, mode), ~_any_fam(prior, rule.absent_before, mode),
                  _any_fam(prior, rule.held_before, mode))


def add_transition_flags(pairs: DataFrame, rules=RULES) -> DataFrame:
    return pairs.select("*", *[transition_flag(r, m).alias(f"{r.name}_{m}")
                               for r in rules for m in MODES])


def order_flags(pairs: DataFrame, since) -> DataFrame:
    """Flagged basket pairs of orders placed on or after ``since``.

    The cutoff applies after the prior lookup, so a prior order may be older.
    """
    return add_transition_flags(pairs).where(
        F.col("order_created_ts") >= F.lit(since).cast("timestamp_ntz"))


def label_actions(assigned: DataFrame, families: DataFrame,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One verb column per family for each assigned cart edit.

    An edit whose variant has several family rows appears once per row; an
    edit of an unmapped variant appears once with all labels NULL. ``keep``
    names further columns of ``assigned`` to carry along.
    """
    j = assigned.join(families, "product_variant_id", "left")
    return j.select(
        "action_id", "customer_id", "order_id_adjusted", "is_order_pending", "order_type",
        "action_created_ts",
        *[F.when(F.col(f"is_{fam}"), F.col("action")).alias(f"{fam}_action") for fam in FAMILIES],
        *keep)


def placed_order_actions(flags: DataFrame, labeled: DataFrame) -> DataFrame:
    """Flagged placed orders paired with the labeled edits tied to them (inner)."""
    acts = (labeled.where(~F.col("is_order_pending"))
            .select(F.col("order_id_adjusted").alias("order_id"), "action_id", "order_type",
                    "base_action", "premium_action", "companion_action", "action_created_ts"))
    j = flags.join(acts, "order_id", "inner")
    return j.select(
        "order_id", "customer_id", "order_created_ts", "prior_order_id",
        "prior_order_created_ts", *TRANSITION_FLAGS, "action_id", "order_type", "base_action",
        "premium_action", "companion_action",
        F.coalesce("action_created_ts", "order_created_ts").alias("reporting_ts"))


def _target_actions(rule: Rule) -> list[str]:
    return [f"{f}_action" for f in rule.gained]


def _qualifies(rule: Rule, mode: str, strict: bool) -> Column:
    """Whether a paired edit may set the decision time of the rule in this mode.

    By default an edit qualifies when a target-family verb is ``added`` or
    NULL and its order type matches or is NULL, so an edit of another product
    still sets the time. ``strict`` requires the target verb to be ``added``
    and the order type to equal the mode.
    """
    otype = F.col("order_type")
    if strict:
        verb = any_of(*[F.col(a) == ADDED for a in _target_actions(rule)])
        return verb & false_if_null(otype == ACTION_TYPE[mode])
    verb = any_of(*[F.col(a).isNull() | (F.col(a) == ADDED) for a in _target_actions(rule)])
    return verb & (otype.isNull() | false_if_null(otype == ACTION_TYPE[mode]))


def placed_transition_times(pairs: DataFrame, strict: bool = False) -> DataFrame:
    """Latest qualifying edit time per true flag of each placed order."""
    keys = ["order_id", "customer_id", "order_created_ts", "prior_order_id",
            "prior_order_created_ts", *TRANSITION_FLAGS]
    times = []
    for r in RULES:
        for m in MODES:
            flag = f"{r.name}_{m}"
            times.append(F.max(F.when(F.col(flag) & _qualifies(r, m, strict),
                                      F.col("reporting_ts"))).alias(f"{flag}_ts"))
    agg = pairs.groupBy(*keys).agg(*times)
    return agg.select(
        "customer_id", F.col("order_id").alias("order_id_adjusted"),
        F.lit(False).alias("is_order_pending"), "order_created_ts", "prior_order_id",
        "prior_order_created_ts", *TRANSITION_FLAGS, *ts_flag_columns(TRANSITION_FLAGS))


def _announced(rule: Rule, mode: str) -> Column:
    """Whether a labeled edit adds what the rule needs to the basket held before."""
    gained = any_of(*[F.col(a) == ADDED for a in _target_actions(rule)])
    return all_of(gained, ~_any_fam("prior_basket", rule.absent_before, mode),
                  _any_fam("prior_basket", rule.held_before, mode), F.col("order_type") == ACTION_TYPE[mode])


def announced_outcomes(flags: DataFrame, labeled: DataFrame) -> DataFrame:
    """Transitions that the edits before an order announced, against those that the order shows.

    One row per order and transition that was announced, placed or both. The edits are those
    tied to the order; removing the product again does not withdraw an announcement.
    """
    edits = labeled.where(~F.col("is_order_pending")).select(
        F.col("order_id_adjusted").alias("order_id"), "order_type", "base_action", "premium_action",
        "companion_action", "action_created_ts")
    keys = ("customer_id", "order_id", *TRANSITION_FLAGS)
    times = (flags.where(F.col("prior_order_id").isNotNull()).select(*keys, "prior_basket")
             .join(edits, "order_id", "left").groupBy(*keys).agg(*[
                 F.max(F.when(_announced(r, m), F.col("action_created_ts"))).alias(f"{r.name}_{m}_ts")
                 for r in RULES for m in MODES]))
    each = F.inline(F.array(*[F.struct(F.lit(f).alias("product_action"), F.col(f"{f}_ts").isNotNull().alias("announced"),
                                       F.col(f).alias("placed"), F.col(f"{f}_ts").alias("announced_ts"))
                              for f in TRANSITION_FLAGS]))
    outcome = (F.when(F.col("announced") & F.col("placed"), "kept").when(F.col("announced"), "dropped")
               .otherwise("unannounced"))
    return (times.select("customer_id", "order_id", each).where("announced or placed")
            .withColumn("outcome", outcome))


def pending_order_flags(labeled: DataFrame, baskets: DataFrame) -> DataFrame:
    """Transitions implied by pending edits against the customer's last placed basket.

    ``labeled`` must carry the edits' ``prior_order_id`` and
    ``prior_order_created_ts`` (see ``label_actions(keep=...)``).
    """
    prior = baskets.select(F.col("order_id").alias("prior_order_id"),
                           F.col("basket").alias("prior_basket"))
    pend = labeled.where(F.col("is_order_pending"))
    # Prior columns of a pending edit describe the customer's latest order.
    j = pend.join(prior, "prior_order_id", "left")
    flags = []
    for r in RULES:
        for m in MODES:
            flags.append(_announced(r, m).alias(f"{r.name}_{m}"))
    return j.select(
        "customer_id", "order_id_adjusted", "action_created_ts", "order_type", "base_action",
        "premium_action", "companion_action", "prior_order_id", "prior_order_created_ts",
        "prior_basket", *flags).distinct()


def pending_transition_times(pending_flags: DataFrame) -> DataFrame:
    """Per pending order: each flag ORed over its edits and the latest edit time behind it."""
    keys = ["customer_id", "order_id_adjusted", "prior_order_id", "prior_order_created_ts"]
    aggs = []
    for f in TRANSITION_FLAGS:
        aggs.append(F.bool_or(f).alias(f))
        aggs.append(F.max(F.when(F.col(f), F.col("action_created_ts"))).alias(f"{f}_ts"))
    agg = pending_flags.groupBy(*keys).agg(*aggs)
    return agg.select(
        "customer_id", "order_id_adjusted", F.lit(True).alias("is_order_pending"),
        F.lit(None).cast("timestamp_ntz").alias("order_created_ts"), "prior_order_id",
        "prior_order_created_ts", *TRANSITION_FLAGS, *ts_flag_columns(TRANSITION_FLAGS))


def collapse_transitions(frames: list[DataFrame], keys: tuple[str, ...],
                         flags: tuple[str, ...]) -> DataFrame:
    """Union branches and collapse on the order keys: OR of flags, latest of times.

    Adds ``unique_action_ts_count`` (distinct non-NULL times, 0 if none) and
    ``max_action_timestamp`` (latest time, NULL if none). Grouping treats NULL
    keys as equal.
    """
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    ts_cols = ts_flag_columns(flags)
    agg = u.groupBy(*keys).agg(*[F.bool_or(f).alias(f) for f in flags],
                               *[F.max(t).alias(t) for t in ts_cols])
    return agg.select(*keys, *flags, *ts_cols,
                      distinct_time_count(ts_cols).alias("unique_action_ts_count"),
                      latest_time(ts_cols).alias("max_action_timestamp"))


def order_transitions(placed: DataFrame, pending: DataFrame) -> DataFrame:
    return collapse_transitions([placed, pending], ORDER_KEYS, TRANSITION_FLAGS)


def transition_counts_by_month(flags: DataFrame) -> DataFrame:
    """Distinct placed orders per month showing each transition (one unpivot, one aggregation)."""
    long = flags.select(
        "order_id", F.trunc(F.to_date("order_created_ts"), "month").alias("month"),
        F.explode(F.array(*[F.when(F.col(f), F.lit(f)) for f in TRANSITION_FLAGS]))
        .alias("transition"))
    return (long.where(F.col("transition").isNotNull()).groupBy("month", "transition")
            .agg(F.count_distinct("order_id").cast("long").alias("orders")))
