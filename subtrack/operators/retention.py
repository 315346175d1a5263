"""Subscriber retention: islands of continuous activity and their monthly metrics.

A customer is a subscriber while at least one subscription is ACTIVE. Status
windows are merged into *islands* (unbroken stretches) with one shuffle on the
customer; islands expand into one row per calendar month (a narrow
``explode``), and every report is an aggregation over those island-months.

Boundary rules:

* ``end_date`` is exclusive; NULL means the window is still open.
* An inverted window (end before start) is read as ending on its start day.
* Windows that touch (one starts on the day another ends) join one island.
* A churn falls in the month of the island's end date; a same-day flicker
  counts as a start and a churn in its month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtrack.operators.sequences import running_count

ACTIVE = "ACTIVE"
# Stand-in for "open ended" while computing running maxima of end dates.
_OPEN_END = _dt.date(9999, 12, 31)
# Tenure band upper edges in days (inclusive), bands 1..5; band 6 is 730+ days,
# band 0 is an island that starts in the month.
TENURE_BAND_EDGES = (60, 121, 212, 364, 729)
VALIDATED_SINCE = "2024-11-01"


def _date(d) -> Column:
    return F.lit(d).cast("date") if not isinstance(d, Column) else d


def active_windows(history: DataFrame) -> DataFrame:
    """Distinct ACTIVE (customer_id, start_date, end_date) windows."""
    return (history.where(F.col("status") == ACTIVE)
            .select("customer_id", "start_date", "end_date")
            .distinct())


def merge_islands(windows: DataFrame, key: str | list[str] = "customer_id",
                  drop_flickers: bool = False) -> DataFrame:
    """Merge windows into numbered islands per key.

    In order of start (then end), a window opens a new island when its start is
    later than the latest end of *all* earlier windows of the key (a running
    max, not the previous row's end, so a short window inside a long one
    cannot split it).
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = windows
    if drop_flickers:
        w = w.where(~(F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("start_date"))))
    # greatest() skips NULLs, so an open window is mapped to the far date first.
    w = w.withColumn("_end", F.when(F.col("end_date").isNull(), F.lit(_OPEN_END))
                     .otherwise(F.greatest("start_date", "end_date")))
    # Windows that agree in start and corrected end are one; as ties they would have no
    # fixed order in the running counts below.
    w = w.select(*keys, "start_date", "_end").distinct()
    # The running max of earlier ends is split by start day, so a key with very
    # many windows spreads over tasks: the max among earlier windows of the same
    # start day, and the max over all earlier start days from a per-day summary.
    same_day = Window.partitionBy(*keys, "start_date").orderBy("_end").rowsBetween(
        Window.unboundedPreceding, -1)
    w = w.withColumn("_day_prev", F.max("_end").over(same_day))
    per_day = w.groupBy(*keys, "start_date").agg(F.max("_end").alias("_day_max"))
    earlier = Window.partitionBy(*keys).orderBy("start_date").rowsBetween(
        Window.unboundedPreceding, -1)
    per_day = per_day.select(*keys, "start_date",
                             F.max("_day_max").over(earlier).alias("_before"))
    w = w.join(per_day, [*keys, "start_date"], "inner")
    prev_max = F.greatest("_day_prev", "_before")
    w = w.withColumn("_new", prev_max.isNull() | (F.col("start_date") > prev_max))
    w = running_count(w, keys, "start_date", "_end", "_new", "island_number")
    isl = w.groupBy(*keys, "island_number").agg(
        F.min("start_date").alias("island_start"),
        F.max("_end").alias("_end"))
    return (isl.withColumn("island_end",
                           F.when(F.col("_end") == F.lit(_OPEN_END), F.lit(None).cast("date"))
                           .otherwise(F.col("_end")))
            .withColumn("is_flicker", F.coalesce(F.col("island_end") == F.col("island_start"),
                                                 F.lit(False)))
            .select(*keys, "island_number", "island_start", "island_end", "is_flicker"))


def subscriber_islands(history: DataFrame, drop_flickers: bool = False) -> DataFrame:
    return merge_islands(active_windows(history), "customer_id", drop_flickers)


def tenure_band(tenure_days: Column, starts_in_month: Column) -> Column:
    band = F.when(starts_in_month, F.lit(0))
    for i, edge in enumerate(TENURE_BAND_EDGES, start=1):
        band = band.when(tenure_days <= edge, F.lit(i))
    return band.otherwise(F.lit(len(TENURE_BAND_EDGES) + 1)).cast("int")


def island_months(islands: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """One row per island and calendar month it touches, classified.

    Months run from the island's start month through its end month, or
    through ``as_of`` (the last reported month) when open or ending later.
    """
    last = _date(as_of)
    regions = customers.select("customer_id", F.col("unified_region").alias("region"))
    start_m = F.trunc("island_start", "month")
    end_m = F.least(F.coalesce(F.trunc("island_end", "month"), last), last)
    m = (islands.where(start_m <= end_m)
         .withColumn("month", F.explode(F.sequence(start_m, end_m, F.expr("interval 1 month")))))
    nxt = F.add_months("month", 1)
    starts_here = F.trunc("island_start", "month") == F.col("month")

    def open_or_after(d: Column) -> Column:
        return F.col("island_end").isNull() | (d <= F.col("island_end"))

    opening = (F.col("island_start") < F.col("month")) & open_or_after(F.col("month"))
    m = (m.withColumn("is_new", starts_here & (F.col("island_number") == 1))
         .withColumn("is_returning", starts_here & (F.col("island_number") > 1))
         .withColumn("is_churned", F.coalesce(
             F.trunc("island_end", "month") == F.col("month"), F.lit(False)))
         .withColumn("is_opening", opening)
         .withColumn("is_active", (F.col("island_start") < nxt) & open_or_after(nxt))
         .withColumn("tenure_days", F.when(opening, F.datediff("month", "island_start"))
                     .cast("int")))
    m = m.withColumn("tenure_band", tenure_band(F.col("tenure_days"), starts_here))
    return (m.join(regions, "customer_id", "left")
            .select("customer_id", "island_number", "month", "region", "island_start",
                    "island_end", "is_new", "is_returning", "is_churned", "is_opening",
                    "is_active", "tenure_days", "tenure_band"))


def _count_if(c: str) -> Column:
    return F.count_if(F.col(c)).cast("long")


def subscriber_flows(months: DataFrame, by: tuple[str, ...] = ("region",)) -> DataFrame:
    """New, returning and churned island counts per month (islands, not customers)."""
    return months.groupBy("month", *by).agg(
        _count_if("is_new").alias("new"), _count_if("is_returning").alias("returning"),
        _count_if("is_churned").alias("churned"))


def subscriber_stocks(months: DataFrame, by: tuple[str, ...] = ("region",)) -> DataFrame:
    return months.groupBy("month", *by).agg(
        _count_if("is_opening").alias("opening"), _count_if("is_active").alias("active"))


def monthly_metrics(months: DataFrame, by: tuple[str, ...] = ("region",),
                    also: tuple[Column, ...] = ()) -> DataFrame:
    """Opening, flows, active, churn rate and net change per month in one aggregation, which ``also`` extends."""
    agg = months.groupBy("month", *by).agg(
        _count_if("is_opening").alias("opening"), _count_if("is_new").alias("new"),
        _count_if("is_returning").alias("returning"), _count_if("is_churned").alias("churned"),
        _count_if("is_active").alias("active"), *also)
    return (agg.withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                     F.col("opening")))
            .withColumn("net_change", (F.col("new") + F.col("returning") - F.col("churned"))
                        .cast("long")))


def year_over_year(months: DataFrame) -> DataFrame:
    """Monthly figures of each region beside those of a year before, and the churn of islands in their first month.

    The figures are grouped with themselves moved on by a year, so a region that is NULL
    finds its past like any other.
    """
    started = F.col("tenure_band") == 0
    now = monthly_metrics(months, also=(
        F.count_if(started).alias("starters"), F.count_if(started & F.col("is_churned")).alias("starters_churned")))
    then = ("active", "churn_rate", "net_change")
    here = ("active", "churn_rate", "net_change", "starters", "starters_churned")
    later = now.select(F.add_months("month", 12).alias("month"), "region", *[F.col(c).alias(f"prior_year_{c}") for c in then])
    both = now.select("month", "region", *here).unionByName(later, allowMissingColumns=True).groupBy("month", "region").agg(
        *[F.max(c).alias(c) for c in (*here, *[f"prior_year_{c}" for c in then])])
    change = F.try_divide((F.col("active") - F.col("prior_year_active")).cast("double"), F.col("prior_year_active")) * 100
    return both.where("active is not null").select(
        "month", "region", "active", "prior_year_active", change.alias("active_change_pct"), "churn_rate",
        "prior_year_churn_rate", "net_change", "prior_year_net_change", "starters", "starters_churned",
        F.try_divide(F.col("starters_churned").cast("double"), F.col("starters")).alias("starter_churn_rate"))


def churn_and_growth(months: DataFrame, by: tuple[str, ...] = ("region",)) -> DataFrame:
    return monthly_metrics(months, by).select("month", *by, "churn_rate", "net_change")


def tenure_band_metrics(months: DataFrame, by: tuple[str, ...] = ("region",)) -> DataFrame:
    agg = months.groupBy("month", *by, "tenure_band").agg(
        F.count(F.lit(1)).alias("islands"), _count_if("is_opening").alias("opening"),
        _count_if("is_churned").alias("churned"))
    return agg.withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                     F.col("opening")))


def period_rollup(months: DataFrame, as_of, grain: str = "quarter",
                  by: tuple[str, ...] = ("region",)) -> DataFrame:
    """Roll island-months up to quarters or years.

    Flows are summed. Opening and active are stocks: they come from the
    period's first month and from its last month up to ``as_of``, months fixed
    for every group, so a group without rows in that month gets 0.
    """
    last = _date(as_of)
    period = F.trunc("month", grain)
    span = {"quarter": 2, "year": 11}[grain]
    m = (months.withColumn("period", period)
         .withColumn("_last", F.least(F.add_months("period", span), last)))
    agg = m.groupBy("period", *by).agg(
        F.count_if(F.col("is_opening") & (F.col("month") == F.col("period"))).cast("long")
        .alias("opening"),
        _count_if("is_new").alias("new"), _count_if("is_returning").alias("returning"),
        _count_if("is_churned").alias("churned"),
        F.count_if(F.col("is_active") & (F.col("month") == F.col("_last"))).cast("long")
        .alias("active"))
    return (agg.withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                     F.col("opening")))
            .withColumnRenamed("period", grain))


def flag_validated(monthly: DataFrame, since=VALIDATED_SINCE) -> DataFrame:
    """Mark months from before the status source was validated."""
    return monthly.withColumn("is_validated_month", F.col("month") >= _date(since))


def check_continuity(monthly: DataFrame, by: tuple[str, ...] = ("region",)) -> DataFrame:
    """Opening of each month against the previous calendar month's active.

    The previous month is found by an equi-join on ``month - 1``, so a gap
    month reads as 0 active. The earliest month overall has no predecessor
    and is left out.
    """
    first = monthly.select(F.min("month")).scalar()
    prev = monthly.select(F.add_months("month", 1).alias("_pm"),
                          *[F.col(b).alias(f"_p_{b}") for b in by],
                          F.col("active").alias("_pa"))
    cond = [F.col("month") == F.col("_pm")] + [F.col(b).eqNullSafe(F.col(f"_p_{b}")) for b in by]
    j = (monthly.select("month", *by, "opening").join(prev, cond, "left")
         .select("month", *by, "opening",
                 F.coalesce(F.col("_pa"), F.lit(0)).cast("long").alias("prior_active"))
         .where(F.col("month") > first))
    return j.withColumn("is_continuous", F.col("opening") == F.col("prior_active"))


def island_audit(history: DataFrame, islands: DataFrame) -> DataFrame:
    """Repeated ACTIVE windows and the share of same-day flicker islands, one row."""
    rows = history.where(F.col("status") == ACTIVE).select(F.count(F.lit(1))).scalar()
    windows = active_windows(history).select(F.count(F.lit(1))).scalar()
    out = islands.agg(F.count(F.lit(1)).alias("islands"),
                      F.count_if("is_flicker").alias("flicker_islands"))
    out = out.withColumn("active_rows", rows).withColumn("distinct_windows", windows)
    return out.select(
        F.col("active_rows").cast("long"), F.col("distinct_windows").cast("long"),
        (F.col("active_rows") - F.col("distinct_windows")).cast("long").alias("repeated_windows"),
        F.col("islands").cast("long"), F.col("flicker_islands").cast("long"),
        F.try_divide(F.col("flicker_islands").cast("double"), F.col("islands"))
        .alias("flicker_share"))


# --- subscription grain -------------------------------------------------------


def subscription_islands(history: DataFrame) -> DataFrame:
    """Islands per subscription, from its distinct ACTIVE windows."""
    w = (history.where(F.col("status") == ACTIVE)
         .select("subscription_id", "start_date", "end_date").distinct())
    return merge_islands(w, "subscription_id")


def subscription_regions(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (subscription, region) through the subscription's customers; no NULL regions.

    A subscription id recorded under customers of two regions belongs to both.
    """
    regions = customers.select("customer_id", F.col("unified_region").alias("region"))
    return (history.select("subscription_id", "customer_id").distinct()
            .join(regions, "customer_id", "inner").where(F.col("region").isNotNull())
            .select("subscription_id", "region").distinct())


def daily_subscription_flows(history: DataFrame, customers: DataFrame,
                             first_day, last_day) -> DataFrame:
    """Daily acquired, churned, net and active subscriptions per region.

    A subscription is active on day d when one of its islands has
    start <= d < end. Islands of one subscription never touch, so "active on d
    but not on d-1" is an island starting on d, and "active on d-1 but not on
    d" is an island ending on d. Active is a running sum of +1/-1 events over a
    per-region day spine, with everything before the first day folded into an
    opening balance; flickers are never active and carry no event. A region whose
    subscriptions were never active has rows of zeros.
    """
    d0, d1 = _date(first_day), _date(last_day)
    regions = subscription_regions(history, customers)
    isl = (subscription_islands(history).where(~F.col("is_flicker"))
           .join(regions, "subscription_id", "inner"))
    event = lambda day, delta: F.struct(F.col(day).alias("day"), F.lit(delta).alias("delta"))
    ev = isl.select("region", F.inline(F.array(event("island_start", 1), event("island_end", -1))))
    opening_day = F.date_sub(d0, 1)
    ev = ev.where(F.col("day") <= d1).withColumn(
        "day", F.when(F.col("day") < d0, opening_day).otherwise(F.col("day")))
    daily = ev.groupBy("region", "day").agg(
        F.count_if((F.col("delta") > 0) & (F.col("day") >= d0)).cast("long").alias("acquired"),
        F.count_if((F.col("delta") < 0) & (F.col("day") >= d0)).cast("long").alias("churned"),
        F.sum("delta").cast("long").alias("delta"))
    spine = (regions.select("region").distinct()
             .withColumn("day", F.explode(F.sequence(opening_day, d1))))
    full = spine.join(daily, ["region", "day"], "left").fillna(0, ["acquired", "churned", "delta"])
    run = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    full = full.withColumn("active", F.sum("delta").over(run).cast("long"))
    return (full.where(F.col("day") >= d0)
            .select("day", "region", "acquired", "churned",
                    (F.col("acquired") - F.col("churned")).cast("long").alias("net"), "active"))


def period_subscription_flows(daily: DataFrame, grain: str) -> DataFrame:
    """Weekly (Monday) or monthly sums of the daily flows with period-end active."""
    # Date arithmetic only, so period edges never depend on the session time zone.
    starts = {"week": F.next_day(F.date_sub("day", 7), "Mon"), "month": F.trunc("day", "month")}
    p = daily.withColumn("period_start", starts[grain])
    agg = p.groupBy("period_start", "region").agg(
        F.sum("acquired").cast("long").alias("acquired"),
        F.sum("churned").cast("long").alias("churned"),
        F.sum("net").cast("long").alias("net"),
        F.max_by("active", "day").cast("long").alias("active"))
    prior = Window.partitionBy("region").orderBy("period_start")
    return (agg.withColumn("active_change", (F.col("active") - F.lag("active").over(prior))
                           .cast("long"))
            .select(F.lit(grain).alias("grain"), "period_start", "region", "acquired",
                    "churned", "net", "active", "active_change"))


def cohort_retention(islands: DataFrame, months: DataFrame, customers: DataFrame,
                     as_of) -> DataFrame:
    """Subscribers of each start month and region who are active at the end of every later month.

    ``months`` are the ``island_months`` of ``islands``. A customer belongs to the
    month in which the first island starts. Every cohort has a row for each month
    up to ``as_of``, also when nobody is left.
    """
    last = _date(as_of)
    keys = ("cohort_month", "region", "month")
    first = (islands.where(F.col("island_number") == 1)
             .select("customer_id", F.trunc("island_start", "month").alias("cohort_month"))
             .where(F.col("cohort_month") <= last))
    regions = customers.select("customer_id", F.col("unified_region").alias("region"))
    sizes = (first.join(regions, "customer_id", "left").groupBy("cohort_month", "region")
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    spine = sizes.select("cohort_month", "region", F.explode(F.sequence(
        "cohort_month", last, F.expr("interval 1 month"))).alias("month"), "cohort_size",
        F.lit(0).cast("long").alias("active"))
    # A customer has at most one island open across a month's end.
    active = (months.where("is_active").select("customer_id", "region", "month")
              .join(first, "customer_id", "inner").groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("active"))
              .withColumn("cohort_size", F.lit(0).cast("long")))
    out = spine.unionByName(active).groupBy(*keys).agg(
        F.sum("cohort_size").alias("cohort_size"), F.sum("active").alias("active"))
    return out.select(
        *keys, F.months_between("month", "cohort_month").cast("int").alias("months_since_start"),
        "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention_rate"))


_GAP_EVENTS = ("island_starts", "island_ends", "flickers", "subscription_acquired",
               "subscription_churned")


def retention_gap_causes(history: DataFrame, customers: DataFrame, first_day,
                         last_day) -> DataFrame:
    """Why subscriptions start and end more often than subscribers do, per month and region.

    A subscription that starts on the day another one of its customer ends is a swap.
    What remains beyond the customer's own starts and ends was added to, or dropped
    from, a customer who stayed active. Customers without a region do not count.
    """
    windows = (history.where(F.col("status") == ACTIVE)
               .select("customer_id", "subscription_id", "start_date", "end_date").distinct())
    subscriptions = merge_islands(windows, ["customer_id", "subscription_id"]).where(~F.col("is_flicker"))

    def events(islands: DataFrame, day: str, **counted: Column) -> DataFrame:
        return islands.select("customer_id", F.col(day).alias("day"), *[
            counted.get(c, F.lit(0)).cast("long").alias(c) for c in _GAP_EVENTS])

    islands, one = subscriber_islands(history), F.lit(1)
    found = (events(islands, "island_start", island_starts=one, flickers=F.col("is_flicker"))
             .unionByName(events(islands, "island_end", island_ends=one))
             .unionByName(events(subscriptions, "island_start", subscription_acquired=one))
             .unionByName(events(subscriptions, "island_end", subscription_churned=one))
             .where(F.col("day").between(_date(first_day), _date(last_day))))
    days = found.groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in _GAP_EVENTS])
    days = days.withColumn("swaps", F.least("subscription_acquired", "subscription_churned"))
    regions = (customers.where(F.col("unified_region").isNotNull())
               .select("customer_id", F.col("unified_region").alias("region")))
    out = (days.join(regions, "customer_id", "inner")
           .groupBy(F.trunc("day", "month").alias("month"), "region")
           .agg(*[F.sum(c).alias(c) for c in (*_GAP_EVENTS, "swaps")]))

    def beyond(subscription: str, island: str) -> Column:
        return F.col(subscription) - F.col("swaps") - (F.col(island) - F.col("flickers"))

    return out.select(
        "month", "region", *_GAP_EVENTS, "swaps",
        beyond("subscription_acquired", "island_starts").alias("added_subscriptions"),
        beyond("subscription_churned", "island_ends").alias("dropped_subscriptions"))


def compare_reports(islands_monthly: DataFrame, subscription_monthly: DataFrame,
                    first_month, last_month) -> DataFrame:
    """Full pairing of island-grain and subscription-grain monthly figures.

    Gaps are subscription value minus island value; relative gaps are over the
    island value, NULL when either side is missing or the island value is 0.
    """
    lo, hi = _date(first_month), _date(last_month)
    a = (islands_monthly.where(F.col("month").between(lo, hi))
         .select("month", "region",
                 (F.col("new") + F.col("returning")).alias("island_starts"),
                 F.col("churned").alias("island_churned"),
                 F.col("active").alias("island_active")))
    b = (subscription_monthly.where(F.col("period_start").between(lo, hi))
         .select(F.col("period_start").alias("month"), "region",
                 F.col("acquired").alias("subscription_acquired"),
                 F.col("churned").alias("subscription_churned"),
                 F.col("active").alias("subscription_active")))
    cond = (a["month"] == b["month"]) & a["region"].eqNullSafe(b["region"])
    j = a.join(b, cond, "full").select(
        F.coalesce(a["month"], b["month"]).alias("month"),
        F.when(a["month"].isNotNull(), a["region"]).otherwise(b["region"]).alias("region"),
        "island_starts", "subscription_acquired", "island_churned", "subscription_churned",
        "island_active", "subscription_active")

    def gap(isl: str, sub: str, name: str):
        g = (F.col(sub) - F.col(isl)).cast("long")
        pct = F.when(F.col(isl) != 0, g.cast("double") / F.col(isl) * 100)
        return [g.alias(f"{name}_gap"), pct.alias(f"{name}_gap_pct")]

    return j.select(
        "month", "region",
        F.col("island_starts").cast("long"), F.col("subscription_acquired").cast("long"),
        *gap("island_starts", "subscription_acquired", "starts"),
        F.col("island_churned").cast("long"), F.col("subscription_churned").cast("long"),
        *gap("island_churned", "subscription_churned", "churned"),
        F.col("island_active").cast("long"), F.col("subscription_active").cast("long"),
        *gap("island_active", "subscription_active", "active"))
