"""Order sequences: ranking a customer's orders, tying cart edits to orders,
winbacks and first-product orders.

Every operator is a window or an aggregation keyed by the customer. Windows
sort by ``(order_created_ts, order_id)`` so ties never depend on storage
order, and late-loaded rows take their place by order time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtrack.functions.columns import GIFT

WINBACK_GAP_DAYS = 180


def qualified_line(lines_alias: str | None = None) -> Column:
    """A qualified product line that is not a free gift (type must be present)."""
    p = f"{lines_alias}." if lines_alias else ""
    # Comparisons on the bare columns reach the parquet scan as pushed filters.
    return ((F.col(f"{p}is_qualified_product") == F.lit(True))
            & F.col(f"{p}line_item_purchase_type").isNotNull()
            & (F.col(f"{p}line_item_purchase_type") != GIFT))


def _day(ts: str):
    return F.to_date(F.col(ts))


def sequence_links(df: DataFrame, key: str, ts: str, tie: str,
                   carry: tuple[str, ...]) -> DataFrame:
    """Position of each row in its key's (ts, tie) order and the previous row's ``carry`` values.

    Adds ``seq_rank`` (1-based) and ``prev_<c>`` for each carried column. The
    work is split by (key, day), so a key holding a large share of all rows is
    spread over as many window partitions as it has active days: each day is
    ranked on its own, and a per-(key, day) summary (row count and last row)
    supplies the rank offset and the previous row across day boundaries. The
    summary window holds one row per active day of a key, not one per row.
    """
    d = df.withColumn("_seq_day", _day(ts))
    local = Window.partitionBy(key, "_seq_day").orderBy(ts, tie)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumn("_seq_local", F.row_number().over(local))
    d = d.withColumn("_seq_n", F.count(F.lit(1)).over(whole))
    for c in carry:
        d = d.withColumn(f"_seq_prev_{c}", F.lag(c).over(local))
    last = F.struct(*[F.last(c).over(whole).alias(f"_c{i}") for i, c in enumerate(carry)])
    d = d.withColumn("_seq_last", last)
    # One summary row per (key, day), taken from the day's first row: the day's
    # row count and its last row, so the input is not scanned or aggregated again.
    summary = d.where(F.col("_seq_local") == 1).select(key, "_seq_day", "_seq_n", "_seq_last")
    days = Window.partitionBy(key).orderBy("_seq_day")
    summary = summary.select(
        key, "_seq_day",
        F.coalesce(F.sum("_seq_n").over(days.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_seq_offset"),
        F.lag("_seq_last").over(days).alias("_seq_before"))
    out = d.join(summary, [key, "_seq_day"], "inner")
    out = out.withColumn("seq_rank", (F.col("_seq_local") + F.col("_seq_offset")).cast("int"))
    for i, c in enumerate(carry):
        out = out.withColumn(f"prev_{c}", F.when(F.col("_seq_local") == 1,
                                                 F.col(f"_seq_before._c{i}"))
                             .otherwise(F.col(f"_seq_prev_{c}")))
    return out.drop("_seq_day", "_seq_local", "_seq_offset", "_seq_before", "_seq_n",
                    "_seq_last", *[f"_seq_prev_{c}" for c in carry])


def running_counts(df: DataFrame, key: str | list[str], ts: str, tie: str,
                   flags: dict[str, str]) -> DataFrame:
    """For each ``name: flag`` pair, the number of rows with the flag true up to and
    including each row, per key in (ts, tie) order.

    Split by (key, day) like :func:`sequence_links`: running counts inside each
    day plus the counts of all earlier days of the key, all flags in one pass.
    """
    keys = [key] if isinstance(key, str) else list(key)
    d = df.withColumn("_rc_day", _day(ts))
    local = (Window.partitionBy(*keys, "_rc_day").orderBy(ts, tie)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumn("_rc_row", F.row_number().over(Window.partitionBy(*keys, "_rc_day")
                                                    .orderBy(ts, tie)))
    for i, flag in enumerate(flags.values()):
        d = d.withColumn(f"_rc_local{i}", F.sum(F.col(flag).cast("int")).over(local))
        d = d.withColumn(f"_rc_n{i}", F.sum(F.col(flag).cast("int")).over(whole))
    per_day = d.where(F.col("_rc_row") == 1).select(
        *keys, "_rc_day", *[f"_rc_n{i}" for i in range(len(flags))])
    days = Window.partitionBy(*keys).orderBy("_rc_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(*keys, "_rc_day", *[
        F.coalesce(F.sum(f"_rc_n{i}").over(days), F.lit(0)).alias(f"_rc_before{i}")
        for i in range(len(flags))])
    out = d.join(per_day, [*keys, "_rc_day"], "inner")
    for i, name in enumerate(flags):
        out = out.withColumn(name, (F.col(f"_rc_local{i}") + F.col(f"_rc_before{i}")).cast("int"))
    return out.drop("_rc_day", "_rc_row", *[f"_rc_local{i}" for i in range(len(flags))],
                    *[f"_rc_n{i}" for i in range(len(flags))],
                    *[f"_rc_before{i}" for i in range(len(flags))])


def running_count(df: DataFrame, key: str | list[str], ts: str, tie: str, flag: str,
                  name: str) -> DataFrame:
    """Number of rows with ``flag`` true up to and including each row (see :func:`running_counts`)."""
    return running_counts(df, key, ts, tie, {name: flag})


def rank_orders(orders: DataFrame) -> DataFrame:
    """Rank each customer's orders in time and link each to the previous one."""
    s = sequence_links(orders.select("customer_id", "order_id", "order_created_ts"),
                       "customer_id", "order_created_ts", "order_id",
                       ("order_id", "order_created_ts"))
    return s.select("customer_id", "order_id", "order_created_ts",
                    F.col("seq_rank").alias("order_rank"),
                    F.col("prev_order_id").alias("prior_order_id"),
                    F.col("prev_order_created_ts").alias("prior_order_created_ts"))


def assign_actions(actions: DataFrame, ranked: DataFrame) -> DataFrame:
    """Tie each cart edit to its customer's next order (an as-of join).

    Edits and orders of a customer are unioned into one time line sorted by
    time, edits before orders at equal times and orders by id; the next order
    of an edit is the first order at or after it. An edit with no later order
    is pending: its id becomes ``-subscription_id`` and its prior columns
    describe the customer's latest order. Nothing joins every edit to every
    order of its customer.
    """
    acts = (actions.where(F.col("action_created_ts").isNotNull())
            .dropDuplicates(["action_id"]))
    order_info = F.struct(
        F.col("order_id").alias("id"), F.col("order_created_ts").alias("ts"),
        F.col("order_rank").alias("rank"), F.col("prior_order_id").alias("prior_id"),
        F.col("prior_order_created_ts").alias("prior_ts"))
    o = ranked.select("customer_id", F.col("order_created_ts").alias("_t"),
                      F.lit(1).alias("_kind"), F.col("order_id").alias("_oid"),
                      order_info.alias("_order"))
    act_info = F.struct("action_id", "subscription_id", "product_variant_id", "action",
                        "order_type", "action_created_ts")
    a = acts.select("customer_id", F.col("action_created_ts").alias("_t"),
                    F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("_oid"),
                    F.lit(None).cast(o.schema["_order"].dataType).alias("_order"),
                    act_info.alias("_act"))
    o = o.withColumn("_act", F.lit(None).cast(a.schema["_act"].dataType))
    line = o.unionByName(a).withColumn("_day", F.to_date("_t"))
    # Walk each (customer, day) backwards so "next order on the same day" is a
    # running value; a per-(customer, day) summary supplies the first order of
    # the nearest later day and the customer's latest order. Both windows are
    # split by day or hold one row per active day, so a customer with very
    # many edits and orders spreads over tasks.
    back = Window.partitionBy("customer_id", "_day").orderBy(
        F.col("_t").desc(), F.col("_kind").desc(), F.col("_oid").desc())
    nxt_same_day = F.last("_order", ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_of_day = F.min(F.when(F.col("_kind") == 1, F.struct("_t", "_oid", "_order")))
    last_of_day = F.max(F.when(F.col("_kind") == 1, F.struct("_t", "_oid", "_order")))
    summary = line.groupBy("customer_id", "_day").agg(first_of_day.alias("_first"),
                                                      last_of_day.alias("_last"))
    later = Window.partitionBy("customer_id").orderBy(F.col("_day").desc())
    summary = summary.select(
        "customer_id", "_day",
        F.last("_first", ignorenulls=True).over(
            later.rowsBetween(Window.unboundedPreceding, -1))["_order"].alias("_after"),
        F.first("_last", ignorenulls=True).over(
            later.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["_order"]
        .alias("_latest"))
    acts_line = (line.withColumn("_same", nxt_same_day).where(F.col("_kind") == 0)
                 .select("customer_id", "_day", "_act", "_same"))
    j = (acts_line.join(summary, ["customer_id", "_day"], "inner")
         .select("customer_id", "_act.*",
                 F.coalesce(F.col("_same"), F.col("_after")).alias("_next"), "_latest"))
    pending = F.col("_next").isNull()
    return j.select(
        "action_id", "customer_id", "subscription_id", "product_variant_id", "action",
        "order_type", "action_created_ts",
        F.when(pending, -F.col("subscription_id")).otherwise(F.col("_next.id"))
        .alias("order_id_adjusted"),
        pending.alias("is_order_pending"),
        F.col("_next.ts").alias("order_created_ts"),
        F.col("_next.rank").cast("int").alias("current_order_rank_by_customer"),
        F.when(pending, F.col("_latest.id")).otherwise(F.col("_next.prior_id"))
        .alias("prior_order_id"),
        F.when(pending, F.col("_latest.ts")).otherwise(F.col("_next.prior_ts"))
        .alias("prior_order_created_ts"),
        F.when(pending, F.col("_latest.rank"))
        .otherwise(F.when(F.col("_next.rank") > 1, F.col("_next.rank") - 1))
        .cast("int").alias("prior_order_rank_by_customer"))


def qualified_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with at least one qualified, non-gift line (a semi join)."""
    q = lines.where(qualified_line()).select("order_id")
    return orders.join(q, "order_id", "left_semi")


def winback_orders(orders: DataFrame, lines: DataFrame,
                   gap_days: int = WINBACK_GAP_DAYS) -> DataFrame:
    """Qualified orders with days since the previous qualified order and winback periods.

    A qualified order placed ``gap_days`` or more days after the previous
    qualified order is a winback and opens a new engagement period.
    """
    return winback_sequence(qualified_orders(orders, lines), gap_days)


def winback_sequence(qualified: DataFrame, gap_days: int = WINBACK_GAP_DAYS) -> DataFrame:
    """:func:`winback_orders` of orders that are known to be qualified."""
    q = qualified.select("order_id", "customer_id", "order_created_ts", "order_created_date")
    s = sequence_links(q, "customer_id", "order_created_ts", "order_id",
                       ("order_id", "order_created_date"))
    days = F.datediff("order_created_date", "prev_order_created_date")
    out = s.select("order_id", "customer_id", "order_created_ts",
                   F.col("prev_order_id").alias("prior_qualified_order_id"),
                   days.cast("int").alias("days_since_prior"))
    out = out.withColumn("is_winback", F.coalesce(F.col("days_since_prior") >= gap_days,
                                                  F.lit(False)))
    out = running_count(out, "customer_id", "order_created_ts", "order_id", "is_winback",
                        "_winbacks")
    return out.select("order_id", "customer_id", "order_created_ts", "prior_qualified_order_id",
                      "days_since_prior", "is_winback",
                      (F.lit(1) + F.col("_winbacks")).cast("int").alias("engagement_period"))


def engagement_periods(winbacks: DataFrame) -> DataFrame:
    """One row per customer and engagement period of :func:`winback_orders`."""
    first = F.min(F.struct("order_created_ts", "order_id"))
    return (winbacks.groupBy("customer_id", "engagement_period")
            .agg(first.alias("_first"), F.max("order_created_ts").alias("last_order_ts"),
                 F.count(F.lit(1)).alias("orders"))
            .select("customer_id", "engagement_period",
                    F.col("_first.order_id").alias("first_order_id"),
                    F.col("_first.order_created_ts").alias("period_start_ts"),
                    "last_order_ts", F.col("orders").cast("long")))


def first_product_orders(orders: DataFrame, lines: DataFrame,
                         line_flag: str = "is_full_size_companion") -> DataFrame:
    """Each customer's earliest order holding a qualified, non-gift line of a family.

    An aggregation (min of ``(time, id)``) rather than a window, so partial
    aggregation absorbs customers with very many orders.
    """
    fam = lines.where((F.col(line_flag) == F.lit(True)) & qualified_line())
    o = orders.join(fam.select("order_id"), "order_id", "left_semi")
    first = o.groupBy("customer_id").agg(F.min(F.struct("order_created_ts", "order_id"))
                                         .alias("_f"))
    return first.select("customer_id", F.col("_f.order_id").alias("order_id"),
                        F.col("_f.order_created_ts").alias("order_created_ts"))
