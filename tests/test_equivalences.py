"""Shortcuts in the plans against their brute-force definitions on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import spark_rows

from subtrack.plans.last_touch import TouchModel
from subtrack.plans.portfolio import PortfolioModel


def test_actions_between_orders_equals_interval_join(spark, data_dir):
    m = PortfolioModel(spark, f"{data_dir}/sf0.01")
    got = spark_rows(m.between.select("order_id", "action_id", "core_action",
                                      "companion_action"))
    edits = m.labeled.where(~F.col("is_order_pending")).select(
        "customer_id", "action_id", "action_created_ts", "core_action", "companion_action")
    o = m.portfolios.select("order_id", "customer_id", "order_created_ts",
                            "prior_order_created_ts")
    brute = o.join(edits, "customer_id").where(
        (F.col("prior_order_created_ts") < F.col("action_created_ts"))
        & (F.col("action_created_ts") < F.col("order_created_ts")))
    want = spark_rows(brute.select("order_id", "action_id", "core_action", "companion_action"))
    assert got == want


def test_touch_window_equals_plain_join(spark, data_dir):
    m = TouchModel(spark, f"{data_dir}/sf0.01")
    got = spark_rows(m.window())
    conv = m.conversions.select("cust_order_id", "customer_id", "prior_order_created_ts",
                                "max_action_timestamp").join(m.persons, "customer_id")
    t = m.t.touches
    brute = (conv.join(t, "person_id").where(
        (F.col("event_occurred_ts") > F.col("prior_order_created_ts"))
        & (F.col("event_occurred_ts") <= F.col("max_action_timestamp")))
        .select("cust_order_id", "person_id", "event_occurred_ts", "event_occurred_date",
                "attribution_source_sk").distinct())
    want = spark_rows(brute)
    assert len(got) > 0 and got == want


def test_report_credits_sum_to_conversions(spark, data_dir):
    from subtrack.plans.attribution import AttributionModel
    m = AttributionModel(spark, f"{data_dir}/sf0.01")
    # A modelled channel may share its row with a passthrough bucket, so whole slices are compared.
    totals = (m.cleaned.groupBy("order_date", "region", "mta_order_type")
              .agg(F.sum("converted").alias("c")))
    sums = (m.report.groupBy("order_date", "region", "mta_order_type")
            .agg(F.count("removal_effects").alias("modelled"), *[F.sum(c).alias(c) for c in (
                "markov_conversions", "first_touch_conversions", "last_touch_conversions",
                "linear_touch_conversions")]).where("modelled > 0"))
    keys = ["order_date", "region", "mta_order_type", "unified_attribution_key"]
    assert m.report.groupBy(*keys).count().where("count > 1").count() == 0
    rows = sums.join(totals, ["order_date", "region", "mta_order_type"]).collect()
    assert rows
    for r in rows:
        for c in ("markov_conversions", "first_touch_conversions", "last_touch_conversions",
                  "linear_touch_conversions"):
            assert abs(r[c] - r.c) < 1e-9 * max(1, r.c)


def test_markov_credit_covers_every_slice_with_effects(spark, data_dir):
    from subtrack.plans.attribution import AttributionModel
    m = AttributionModel(spark, f"{data_dir}/sf0.01")
    keys = ["order_date", "region", "mta_order_type", "unified_attribution_key"]
    eff = spark_rows(m.effects.select(*keys))
    credit = spark_rows(m.markov.select(*keys))
    assert eff == credit
    assert any(r[1] is None for r in credit)
