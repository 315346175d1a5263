"""Touch paths for multi-touch attribution: collection, counting and cleaning.

A *slice* is one (order_date, region, mta_order_type). Converting paths come
from orders, non-converting paths from web ids that have not ordered since
their touches; both are counted per slice and path, combined, and cleaned:
missing tracking and direct-only paths are set aside as passthrough buckets,
trailing Direct steps are cut, and the remaining Direct steps are stripped
before modelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtrack.functions import paths as P
from subtrack.functions.columns import TRANSITION_FLAGS, any_of

SLICE = ("order_date", "region", "mta_order_type")
PATH_COLS = ("unified_attribution_key_touchpoints", "marketing_channel_touchpoints")
KEY_PATH = "unified_attribution_key_touchpoints"
CHANNEL_PATH = "marketing_channel_touchpoints"
# Order types taken into the channel models, and the channel of orders counted.
MODEL_ORDER_TYPES = ("winback", "companion")
SALES_CHANNEL = "DTC"
NON_CONVERTING_TYPE = "winback"


def converting_orders(orders: DataFrame, order_paths: DataFrame, start,
                      order_types=MODEL_ORDER_TYPES, sales_channel: str = SALES_CHANNEL,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Orders that count as conversions, one row per stored path, with the order columns ``keep``."""
    o = (orders.where((F.col("order_created_date") >= start)
                      & (F.col("sales_channel") == sales_channel))
         .select("order_id", F.col("order_created_date").alias("order_date"),
                 F.col("unified_region").alias("region"), *keep))
    p = (order_paths.where(F.col("mta_order_type").isin(*order_types))
         .select("order_id", "mta_order_type", P.fill_missing(F.col(KEY_PATH)).alias(KEY_PATH),
                 CHANNEL_PATH))
    return o.join(p, "order_id", "inner")


def converting_path_counts(orders: DataFrame, order_paths: DataFrame, start) -> DataFrame:
    """Distinct converting orders per type, key path, channel path, day and region."""
    return (converting_orders(orders, order_paths, start)
            .groupBy("mta_order_type", KEY_PATH, CHANNEL_PATH, "order_date", "region")
            .agg(F.count_distinct("order_id").cast("long").alias("converted")))


def slice_revenue(orders: DataFrame, order_paths: DataFrame, start) -> DataFrame:
    """Revenue of the converting orders per slice and currency; an order counts once a slice."""
    money = ("currency", "order_total")
    once = converting_orders(orders, order_paths, start, keep=money).select(
        *SLICE, "order_id", *money).distinct()
    return once.groupBy(*SLICE, "currency").agg(
        F.sum(F.coalesce("order_total", F.lit(0.0))).alias("revenue"))


def person_regions(journeys: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (web id, customer, region) from journeys that ended in an order."""
    o = orders.select("order_id", "customer_id", F.col("unified_region").alias("region"))
    return (journeys.where(F.col("order_id").isNotNull()).select("person_id", "order_id")
            .join(o, "order_id", "left").select("person_id", "customer_id", "region")
            .distinct())


def non_converting_path_counts(open_paths: DataFrame, regions: DataFrame, start) -> DataFrame:
    """Distinct non-converted web ids per key path, channel path, last-touch day and region."""
    r = regions.where(F.col("region").isNotNull()).select("person_id", "region").distinct()
    p = (open_paths.where(F.col("last_touch_date").isNotNull()
                          & (F.col("last_touch_date") >= start))
         .select("person_id", P.fill_missing(F.col(KEY_PATH)).alias(KEY_PATH), CHANNEL_PATH,
                 F.col("last_touch_date").alias("order_date")))
    return (p.join(r, "person_id", "inner")
            .groupBy(KEY_PATH, CHANNEL_PATH, "order_date", "region")
            .agg(F.count_distinct("person_id").cast("long").alias("non_converted"))
            .select(F.lit(NON_CONVERTING_TYPE).alias("mta_order_type"), KEY_PATH, CHANNEL_PATH,
                    "order_date", "region", "non_converted"))


def combine_path_counts(converting: DataFrame, non_converting: DataFrame) -> DataFrame:
    """One extract row per type, paths, day and region with both counts (NULL keys equal)."""
    keys = ["mta_order_type", KEY_PATH, CHANNEL_PATH, "order_date", "region"]
    u = (converting.withColumn("non_converted", F.lit(0).cast("long"))
         .unionByName(non_converting.withColumn("converted", F.lit(0).cast("long"))))
    return u.groupBy(*keys).agg(F.sum("converted").cast("long").alias("converted"),
                                F.sum("non_converted").cast("long").alias("non_converted"))


def clean_paths(combined: DataFrame) -> DataFrame:
    """Flag missing-tracking (``mfr``) and direct-only paths; cut trailing Direct steps.

    ``None`` and empty paths read as missing; the missing test is a
    case-sensitive substring match, so a lower-case label is an ordinary
    step. Rows are not regrouped.
    """
    p = P.fill_missing(F.col(KEY_PATH), ("None",))
    s = P.steps(p)
    direct_only = P.is_direct_only(s)
    cleaned = F.when(direct_only, p).otherwise(
        F.array_join(P.trim_trailing_direct(s), P.SEPARATOR))
    return combined.select(
        "mta_order_type", cleaned.alias(KEY_PATH), CHANNEL_PATH, "order_date", "region",
        F.col(KEY_PATH).alias("source_key_path"), "converted", "non_converted",
        p.contains(P.MISSING_MARK).cast("int").alias("mfr"),
        direct_only.cast("int").alias("direct_only"))


def modelable_paths(cleaned: DataFrame) -> DataFrame:
    """Paths entering the channel models, summed per slice and cleaned path.

    ``model_path`` removes every ``"Direct > "`` substring left to right, so
    ``"Paid Direct > Email"`` becomes ``"Paid Email"``; rows sharing a
    model path stay separate.
    """
    m = cleaned.where((F.col("mfr") == 0) & (F.col("direct_only") == 0))
    agg = m.groupBy(*SLICE, KEY_PATH).agg(
        F.sum("converted").cast("long").alias("converted"),
        F.sum("non_converted").cast("long").alias("non_converted"))
    return agg.select(*SLICE, KEY_PATH,
                      F.replace(F.col(KEY_PATH), F.lit(P.DIRECT_STEP), F.lit("")).alias("model_path"),
                      "converted", "non_converted")


def passthrough_buckets(cleaned: DataFrame) -> DataFrame:
    """Missing-tracking and direct-only conversions per slice, in all four measures."""
    agg = (cleaned.where(F.col("region").isNotNull()).groupBy(*SLICE).agg(
        F.sum(F.when(F.col("mfr") == 1, F.col("converted")).otherwise(0)).alias("_missing"),
        F.sum(F.when(F.col("direct_only") == 1, F.col("converted")).otherwise(0)).alias("_direct")))
    rows = agg.select(*SLICE, F.explode(F.array(
        F.struct(F.lit(P.MISSING_LABEL).alias("k"), F.col("_missing").cast("double").alias("v")),
        F.struct(F.lit(P.DIRECT).alias("k"), F.col("_direct").cast("double").alias("v")))).alias("b"))
    return rows.select(
        *SLICE, F.col("b.k").alias("unified_attribution_key"),
        *[F.col("b.v").alias(m) for m in ("markov_conversions", "first_touch_conversions",
                                           "last_touch_conversions", "linear_touch_conversions")],
        F.lit(None).cast("double").alias("removal_effects"))


# --- collecting paths from raw touches ----------------------------------------

_STEP_FIELDS = ("unified_attribution_key", "marketing_channel")


def _join_non_null(values, sep: str = P.SEPARATOR):
    vals = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(vals) > 0, F.array_join(vals, sep))


def _field(name: str):
    return lambda t: t[name]


def _collect_paths(touches: DataFrame, keys: list[str]) -> DataFrame:
    """Join the touches of each key, repeats once, into time-ordered key and channel paths.

    Two levels, so no single group holds every touch of a heavy web id: first
    each (key, day) sorts its own touches by (time, touch id) into a chunk,
    then each key concatenates its day chunks in day order. The second level
    holds one entry per active day, not per touch.
    """
    day = (touches.groupBy(*keys, F.to_date("event_occurred_ts").alias("_day")).agg(
        F.array_sort(F.collect_set(F.struct("event_occurred_ts", "touch_id",
                                             *_STEP_FIELDS, "event_occurred_date")))
        .alias("_t")))
    chunk = day.select(*keys, "_day",
                       F.element_at("_t", -1)["event_occurred_date"].alias("_last_date"),
                       F.size("_t").alias("_n"),
                       *[_join_non_null(F.transform("_t", _field(f))).alias(f)
                         for f in _STEP_FIELDS])
    agg = chunk.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_day", *_STEP_FIELDS))).alias("_c"),
        F.sum("_n").cast("int").alias("touchpoint_count"),
        F.max_by("_last_date", "_day").alias("last_touch_date"))
    return agg.select(*keys, "last_touch_date",
                      _join_non_null(F.transform("_c", lambda c: c["unified_attribution_key"]))
                      .alias(KEY_PATH),
                      _join_non_null(F.transform("_c", lambda c: c["marketing_channel"]))
                      .alias(CHANNEL_PATH),
                      "touchpoint_count")


def collect_order_paths(targets: DataFrame, persons: DataFrame, touches: DataFrame,
                        bucket_days: int = 14) -> DataFrame:
    """Time-ordered touch paths for ``targets`` rows (order_id, mta_order_type,
    customer_id, prior_order_created_ts, order_created_ts).

    Touches of the customer's web ids after the previous order (no lower
    bound for a first order) up to the order time are collected once per
    touch id, sorted by time then id. Orders without such touches keep a row
    with NULL paths and a count of 0.
    """
    from subtrack.operators.last_touch import range_join_touches
    cols = ("person_id", "event_occurred_ts", "event_occurred_date", "touch_id", *_STEP_FIELDS)
    w = (targets.join(persons, "customer_id", "inner")
         .select("order_id", "mta_order_type", "person_id",
                 F.col("prior_order_created_ts").alias("_lo"),
                 F.col("order_created_ts").alias("_hi")))
    pairs = range_join_touches(w, touches, "_lo", "_hi", bucket_days, cols)
    keys = ["order_id", "mta_order_type"]
    collected = _collect_paths(pairs, keys).drop("last_touch_date")
    # Every target order keeps its row; one without touches has NULL paths and count 0.
    return (targets.select(*keys).distinct().join(collected, keys, "left")
            .select(*keys, KEY_PATH, CHANNEL_PATH,
                    F.coalesce("touchpoint_count", F.lit(0)).cast("int").alias("touchpoint_count")))


def collect_open_paths(persons: DataFrame, orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Paths of web ids' touches after their last order (all touches when none).

    A web id's last order is the latest order of any customer linked to it.
    Only touches after it count; the path's last-touch day is the day of the
    latest such touch.
    """
    last = (persons.join(orders.select("customer_id", "order_created_ts"), "customer_id", "inner")
            .groupBy("person_id").agg(F.max("order_created_ts").alias("_last")))
    t = touches.join(last, "person_id", "left")
    open_t = t.where(F.col("_last").isNull() | (F.col("event_occurred_ts") > F.col("_last")))
    return _collect_paths(open_t, ["person_id"])


def transition_journeys(actions: DataFrame, flags: DataFrame) -> DataFrame:
    """Order transitions and orders without one, as targets of :func:`collect_order_paths` with their month.

    ``actions`` has a row for each transition and its time, ``flags`` the flagged placed
    orders. An order without a transition has the empty order type.
    """
    ends = ("customer_id", "prior_order_created_ts")
    plain = flags.where(F.col("prior_order_id").isNotNull() & ~any_of(*map(F.col, TRANSITION_FLAGS)))
    journeys = (actions.select(F.col("cust_order_id").alias("order_id"), F.col("product_action").alias("mta_order_type"),
                               *ends, F.col("action_ts").alias("order_created_ts"))
                .unionByName(plain.select(F.col("order_id").cast("string"), F.lit("").alias("mta_order_type"), *ends,
                                          "order_created_ts")))
    return journeys.withColumn("order_date", F.trunc(F.to_date("order_created_ts"), "month"))


def transition_path_counts(actions: DataFrame, flags: DataFrame, persons: DataFrame,
                           touches: DataFrame) -> DataFrame:
    """Touch paths before order transitions and before orders without one, as an extract for the channel models.

    A slice is a month and a transition, named by the columns of other extracts; an order
    without a transition counts as non-converted in every slice of its month.
    """
    journeys = transition_journeys(actions, flags)
    return in_every_slice(journey_path_counts(journeys, persons, touches), journeys,
                          (KEY_PATH, CHANNEL_PATH), ("converted", "non_converted"))


def journey_path_counts(journeys: DataFrame, persons: DataFrame, touches: DataFrame) -> DataFrame:
    """Touch paths of :func:`transition_journeys`; those without a transition stay a slice of their own."""
    keys = ["order_id", "mta_order_type"]
    n = lambda counts: F.sum(F.when(counts, 1).otherwise(0))
    return (collect_order_paths(journeys, persons, touches)
            .join(journeys.select(*keys, "order_date"), keys)
            .groupBy("mta_order_type", P.fill_missing(F.col(KEY_PATH)).alias(KEY_PATH), CHANNEL_PATH, "order_date",
                     F.lit("all").alias("region"))
            .agg(n(F.col("mta_order_type") != "").alias("converted"),
                 n(F.col("mta_order_type") == "").alias("non_converted")))


def in_every_slice(sums: DataFrame, journeys: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...]) -> DataFrame:
    """Add the ``measures`` of each month's orders without a transition to every transition of that month.

    Sums over paths can be shared out after the paths are counted, so that no path is read once a slice.
    """
    converts = F.col("mta_order_type") != ""
    slices = journeys.where(converts).groupBy("order_date").agg(F.collect_set("mta_order_type").alias("_types"))
    types = F.when(converts, F.array("mta_order_type")).otherwise(F.col("_types"))
    return (sums.join(slices, "order_date", "left")
            .select("order_date", "region", F.explode(types).alias("mta_order_type"), *keys, *measures)
            .groupBy(*SLICE, *keys).agg(*[F.sum(m).alias(m) for m in measures]))
