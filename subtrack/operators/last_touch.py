"""Last-touch attribution: which marketing touch gets the credit for a decision.

A conversion is an order transition with a prior order and a decision time.
Its candidate touches are those of the customer's web ids after the prior
order and up to the decision (lower bound strict, upper inclusive). Per
conversion, source and day only the latest touch survives; the credited
touch is the latest *non-direct* one, else the latest of all.

The touch window is a range join. Joining on the web id alone would pair a
conversion with every touch of the id, which explodes for shared devices (one
id can hold a large share of all touches). Both sides are therefore keyed by
(web id, time bucket): each conversion is repeated once per bucket its window
overlaps and each touch lands in exactly one bucket, so the hot id is spread
over many join keys and only touches near the window are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtrack.functions.columns import TRANSITION_FLAGS, customer_order_key

DIRECT_KEY = "Direct"
TOUCH_COLUMNS = ("person_id", "event_occurred_ts", "event_occurred_date", "attribution_source_sk")
BUCKET_DAYS = 14


def customer_persons(links: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (customer, web id) links of customers who have placed an order."""
    return (links.select("customer_id", "person_id").distinct()
            .join(orders.select("customer_id"), "customer_id", "left_semi"))


def eligible_conversions(transitions: DataFrame) -> DataFrame:
    """Transitions with a prior order and a decision time, keyed ``customer-order``."""
    return (transitions.where(F.col("prior_order_id").isNotNull()
                              & F.col("max_action_timestamp").isNotNull())
            .withColumn("cust_order_id",
                        customer_order_key(F.col("customer_id"), F.col("order_id_adjusted"))))


def unpivot_transitions(conversions: DataFrame,
                        keys: tuple[str, ...] = ("customer_id", "order_id_adjusted",
                                                 "is_order_pending", "order_created_ts",
                                                 "prior_order_id", "prior_order_created_ts",
                                                 "cust_order_id")) -> DataFrame:
    """One row per true flag: ``product_action`` and its time, else the order time."""
    entries = F.array(*[F.struct(F.lit(f).alias("product_action"), F.col(f).alias("on"),
                                 F.coalesce(F.col(f"{f}_ts"), F.col("order_created_ts"))
                                 .alias("action_ts"))
                        for f in TRANSITION_FLAGS])
    return (conversions.select(*keys, F.inline(F.filter(entries, lambda e: e["on"])))
            .drop("on"))


def _bucket(ts: Column, days: int) -> Column:
    return F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")) / days).cast("int")


def range_join_touches(windows: DataFrame, touches: DataFrame, lo: str, hi: str,
                       bucket_days: int = BUCKET_DAYS,
                       touch_cols: tuple[str, ...] = TOUCH_COLUMNS,
                       open_start: bool = True) -> DataFrame:
    """Pair each window row ``(person_id, lo, hi, ...)`` with touches in ``(lo, hi]``.

    ``lo`` NULL means no lower bound. Without ``open_start``, for windows that all have one,
    the look at the earliest touch is saved. Windows are expanded over time buckets
    so the equi-join key is (person_id, bucket); the exact bounds are then
    applied as a residual filter. ``touch_cols`` are the touch columns kept
    (they must include ``person_id`` and ``event_occurred_ts``).
    """
    t = touches.select(*touch_cols).withColumn("_b", _bucket(F.col("event_occurred_ts"),
                                                               bucket_days))
    if open_start:
        lo_eff = F.coalesce(F.col(lo), touches.select(F.min("event_occurred_ts")).scalar())
        bounded = F.col(lo).isNull() | (F.col(lo) < F.col(hi))
    else:
        lo_eff, bounded = F.col(lo), F.col(lo) < F.col(hi)
    w = (windows.where(F.col(hi).isNotNull() & bounded)
         .withColumn("_b", F.explode(F.sequence(_bucket(F.least(lo_eff, F.col(hi)), bucket_days),
                                                _bucket(F.col(hi), bucket_days)))))
    j = w.join(t, ["person_id", "_b"], "inner")
    return j.where((F.col(lo).isNull() | (F.col("event_occurred_ts") > F.col(lo)))
                   & (F.col("event_occurred_ts") <= F.col(hi))).drop("_b")


def touch_pairs(conversions: DataFrame, persons: DataFrame, touches: DataFrame,
                keys: tuple[str, ...], hi: str, lookback_days: int | None = None,
                bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Touches of each conversion's web ids after the prior order, up to ``hi``; repeats stay.

    With ``lookback_days`` a touch must also be later than ``hi`` minus that
    many days. Conversions without any touch in their window disappear.
    """
    lo = F.col("prior_order_created_ts")
    if lookback_days is not None:
        cap = F.col(hi) - F.make_dt_interval(F.lit(lookback_days))
        lo = F.greatest(lo, cap)
    conv = (conversions.select(*keys, "customer_id", lo.alias("_lo"), F.col(hi).alias("_hi"))
            .join(persons, "customer_id", "inner"))
    pairs = range_join_touches(conv, touches, "_lo", "_hi", bucket_days, open_start=False)
    return pairs.select(*keys, *TOUCH_COLUMNS)


def touches_in_window(*args, **options) -> DataFrame:
    """The distinct rows of ``touch_pairs``, which takes the same arguments."""
    return touch_pairs(*args, **options).distinct()


def dedupe_daily(touches: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Latest touch per conversion key, source and day; ties go to the smaller web id."""
    w = Window.partitionBy(*keys, "attribution_source_sk", "event_occurred_date").orderBy(
        F.col("event_occurred_ts").desc(), F.col("person_id").asc())
    return touches.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def raw_last_touch(touches: DataFrame, keys: tuple[str, ...] = ("cust_order_id",)) -> DataFrame:
    """Latest touch by recency alone; ties by source (NULL last), then web id."""
    w = Window.partitionBy(*keys).orderBy(
        F.col("event_occurred_ts").desc(), F.col("attribution_source_sk").asc_nulls_last(),
        F.col("person_id").asc())
    return touches.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def last_non_direct(touches: DataFrame, sources: DataFrame, keys: tuple[str, ...],
                    direct_key: str = DIRECT_KEY) -> DataFrame:
    """The latest non-direct touch per key, else the latest touch; adds ``touch_rank``.

    A touch is non-direct when its source key equals, exactly, a key of the
    source dimension other than ``direct_key``; unknown, NULL, mis-cased or
    padded keys rank as direct. The dimension is a small fixed table. One aggregation
    picks the touch, so all but one per key and task are gone before the shuffle;
    repeated and superseded touches in ``touches`` do no harm.
    """
    known = (sources.where(F.col("attribution_source_sk") != direct_key)
             .select("attribution_source_sk", F.lit(True).alias("_non_direct")).distinct())
    j = touches.join(known, "attribution_source_sk", "left")
    # Time counted back from a fixed moment, so that the smallest value is the latest touch.
    age = F.timestamp_diff("MICROSECOND", "event_occurred_ts", F.lit("1970-01-01").cast("timestamp_ntz"))
    best = F.min(F.struct(F.col("_non_direct").isNull().alias("_direct"), age.alias("_age"),
                          F.col("attribution_source_sk").isNull().alias("_no_source"),
                          "attribution_source_sk", "person_id", "event_occurred_ts", "event_occurred_date"))
    return j.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col("_best")[c].alias(c) for c in TOUCH_COLUMNS], F.lit(1).alias("touch_rank"))


def source_mix(by_action: DataFrame) -> DataFrame:
    """Credited conversions per month, product action and source."""
    return (by_action.groupBy(F.trunc(F.to_date("action_ts"), "month").alias("month"),
                              "product_action", "attribution_source_sk")
            .agg(F.count_distinct("cust_order_id").cast("long").alias("conversions")))


def lag_quantiles(by_order: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 hours from credited touch to decision, per source."""
    # Wall-clock difference of the zone-less timestamps, independent of the session zone.
    lag = F.timestamp_diff("MICROSECOND", "event_occurred_ts", "max_action_timestamp") / F.lit(3.6e9)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    agg = by_order.groupBy("attribution_source_sk").agg(
        F.count(F.lit(1)).cast("long").alias("conversions"), q.alias("_q"))
    return agg.select("attribution_source_sk", "conversions",
                      F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                      F.col("_q")[2].alias("p99_hours"))
