"""Reconciliation with raw orders and skipped slices, worked by hand; plans and reruns of the weekly job."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from frames import d, table, ts
from helpers import spark_rows
from subtrack.operators import attribution as A
from subtrack.operators import checks as C
from subtrack.operators import paths as P
from subtrack.plans import attribution, last_touch, orders, weekly


def test_attributed_conversions_against_raw_orders(spark):
    report = spark.createDataFrame([
        (d("2026-11-30"), "NA", "winback", 1.25), (d("2026-11-02"), "NA", "winback", 0.75), (d("2026-11-02"), "EU", "winback", 9.0),
        (d("2026-12-01"), "NA", "winback", 8.0), (d("2026-12-01"), "NA", "companion", 5.0), (d("2026-12-01"), None, "companion", 7.0),
        (d("2025-12-01"), "NA", "companion", 3.0)],
        "order_date date, region string, mta_order_type string, markov_conversions double")
    attributed = C.attributed_monthly(report)
    assert spark_rows(attributed) == [("companion", 2025, 12, 3.0), ("companion", 2026, 12, 5.0),
                                      ("winback", 2026, 11, 2.0), ("winback", 2026, 12, 8.0)]
    raw = spark.createDataFrame([("winback", 2026, 11, 2), ("winback", 2026, 12, 1600), ("companion", 2026, 12, 4),
                                 ("winback", 2026, 10, 1)], "mta_order_type string, year int, month int, raw_orders long")
    found = {(r.mta_order_type, r.month): r for r in C.reconcile(attributed, raw).collect()}
    assert set(found) == {("winback", 11), ("winback", 12), ("companion", 12)}  # months without either side drop out
    agree, over = found["winback", 11], found["companion", 12]
    assert (agree["diff"], agree.pct_diff, agree.is_discrepancy) == (0, 0, False)
    assert (over["diff"], over.pct_diff, over.is_discrepancy) == (1, 25, True)
    outcome = {r.line: r.run_status for r in C.review_outcomes(C.reconcile(attributed, raw)).collect()}
    assert set(outcome.values()) == {"warning"}
    assert "2026-12  companion  markov: 5  raw: 4  diff: +1" in outcome
    assert "2026-12  winback  markov: 8  raw: 1,600  diff: -1,592" in outcome
    fine = C.review_outcomes(C.reconcile(attributed.where("month = 11"), raw))
    assert [r.run_status for r in fine.collect()] == ["ok"]


@pytest.mark.parametrize("attributed, raw, pct", [(33.0, 32, 3.12), (35.0, 32, 9.38), (1.0, 0, None)])
def test_percentages_round_half_to_even(spark, attributed, raw, pct):
    one = spark.createDataFrame([("winback", 2026, 1, attributed)], "mta_order_type string, year int, month int, markov_conversions double")
    other = spark.createDataFrame([("winback", 2026, 1, raw)], "mta_order_type string, year int, month int, raw_orders long")
    assert C.reconcile(one, other).first().pct_diff == pct  # 3.125 and 9.375 are ties


def test_reasons_of_skipped_slices(spark):
    rows = [("winback", "A > B", "NA", 2, 0), ("winback", "A", None, 3, 0), ("winback", "Direct", "EU", 4, 0),
            ("winback", None, "EU", 1, 0), ("winback", "A", "UK", 0, 5), ("winback", "Direct", "UK", 6, 0)]
    combined = spark.createDataFrame(
        [(t, p or "Missing from tracking", p, d("2026-12-01"), r, c, n) for t, p, r, c, n in rows],
        f"mta_order_type string, {P.KEY_PATH} string, {P.CHANNEL_PATH} string, order_date date, region string, "
        "converted long, non_converted long")
    cleaned = P.clean_paths(combined)
    modelable = P.modelable_paths(cleaned)
    report = A.attribution_report(A.markov_credit(modelable, A.removal_effects(A.transition_matrix(modelable))),
                                  A.heuristic_credits(modelable), P.passthrough_buckets(cleaned))
    found = {(r.region, r.reason, r.converted) for r in A.skipped_slices(cleaned, modelable, report).collect()}
    assert found == {(None, "null_region", 3), ("EU", "no_modelable_paths", 5), ("UK", "no_conversions", 6)}


def test_causes_of_gaps(spark):
    order = lambda k, **other: dict(order_id=k, order_created_date=d("2026-12-01"), unified_region="NA", sales_channel="DTC") | other
    shop = table(spark, "shop_orders", [order(k) for k in range(1, 7)] + [order(7, unified_region="EU"), order(8, sales_channel=None)])
    winbacks = spark.createDataFrame([(k, k != 6) for k in range(1, 9)], "order_id long, is_winback boolean")
    companion = spark.createDataFrame([(1,)], "order_id long")
    path = lambda k, kind, keys, channels=None: dict(
        order_id=k, mta_order_type=kind, unified_attribution_key_touchpoints=keys, marketing_channel_touchpoints=channels)
    paths = table(spark, "order_touchpaths", [
        path(1, "winback", "A"), path(1, "winback", "A"), path(1, "companion", None), path(1, "companion", ""),
        path(2, "winback", "A"), path(2, "winback", "A", "x"), path(3, "reorder", "A"), path(6, "winback", "A"), path(7, "winback", "A")])
    found = {(r.order_id, r.mta_order_type, r.difference, r.cause)
             for r in C.gap_orders(shop, winbacks, companion, paths, "2026-01-01").collect()}
    assert found == {(2, "winback", 1, "several_paths"), (3, "winback", -1, "other_type"), (4, "winback", -1, "no_path"),
                     (5, "winback", -1, "no_path"), (6, "winback", 1, "not_raw")}


def test_channels_of_transitions_get_all_conversions(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    found = attribution.transition_channel_attribution(spark, tables)
    sums = found.groupBy("month", "product_action").agg(*[F.round(F.sum(m), 6).alias(m) for m in A.MEASURES])
    want = last_touch.transition_actions_long(spark, tables).groupBy(
        F.trunc(F.to_date("action_ts"), "month").alias("month"), "product_action").count()
    assert spark_rows(sums) == sorted((*r[:2], *[float(r[2])] * 4) for r in spark_rows(want))
    assert found.where("removal_effects > 0").count() > 0


def test_paths_before_transitions(spark):
    actions = spark.createDataFrame([("1-5", 1, "upsell_sub", ts("2026-01-01"), ts("2026-02-03"))],
                                    "cust_order_id string, customer_id long, product_action string, "
                                    "prior_order_created_ts timestamp_ntz, action_ts timestamp_ntz")
    flags = [f for f in P.TRANSITION_FLAGS]
    kinds = "customer_id long, order_id long, prior_order_id long, prior_order_created_ts timestamp_ntz, order_created_ts timestamp_ntz, "
    rows = [(1, 6, 5, ts("2026-02-05"), ts("2026-02-09")), (1, 7, None, None, ts("2026-02-09")), (1, 8, 6, ts("2026-02-09"), ts("2026-03-09"))]
    flagged = spark.createDataFrame([(*r, *[False] * 8) for r in rows], kinds + ", ".join(f"{f} boolean" for f in flags))
    persons = spark.createDataFrame([(1, 10)], "customer_id long, person_id long")
    touches = table(spark, "touches", [dict(
        touch_id=k, person_id=10, event_occurred_ts=ts(at), event_occurred_date=d(at[:10]), unified_attribution_key=key)
        for k, at, key in ((1, "2026-01-01", "early"), (2, "2026-01-02", "A"), (2, "2026-01-02", "A"), (3, "2026-02-03", "B"), (4, "2026-02-06", None))])
    found = P.transition_path_counts(actions, flagged, persons, touches)
    assert {(str(r.order_date), r.mta_order_type, r[P.KEY_PATH], r.converted, r.non_converted) for r in found.collect()} == {
        ("2026-02-01", "upsell_sub", "A > B", 1, 0), ("2026-02-01", "upsell_sub", "Missing from tracking", 0, 1)}


def test_orders_without_transition_add_to_every_slice_of_their_month(spark):
    journeys = spark.createDataFrame([(d("2026-01-01"), "a"), (d("2026-01-01"), "b"), (d("2026-01-01"), ""), (d("2026-02-01"), "")],
                                     "order_date date, mta_order_type string")
    sums = spark.createDataFrame([(d("2026-01-01"), "all", "a", "x", 1), (d("2026-01-01"), "all", "", "x", 2),
                                  (d("2026-02-01"), "all", "", "x", 5)],
                                 "order_date date, region string, mta_order_type string, state string, weight long")
    found = P.in_every_slice(sums, journeys, ("state",), ("weight",)).collect()
    assert {(str(r.order_date), r.mta_order_type, r.state, r.weight) for r in found} == {
        ("2026-01-01", "a", "x", 3), ("2026-01-01", "b", "x", 2)}


def test_paths_before_transitions_are_collected_once(spark, data_dir):
    m = last_touch.TouchModel(spark, f"{data_dir}/sf0.01")
    found = P.transition_path_counts(m.actions_long, m.orders.flags, m.persons, m.t.touches)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_set(struct(event_occurred_ts") == 1


def test_lines_and_edits_are_not_shuffled_by_variant(spark, data_dir):
    m = orders.OrderModel(spark, f"{data_dir}/sf0.01")
    for frame in (m.baskets, m.labeled):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning(product_variant_id" not in plan


def _run_root(spark):
    return spark.conf.get("spark.sql.warehouse.dir") + f"/job-{uuid.uuid4().hex}"


def test_job_stopped_after_any_step_ends_like_a_clean_run(spark, data_dir):
    tables, root = f"{data_dir}/sf0.001", _run_root(spark)
    for step in weekly.STEPS:
        stopped = weekly.run_weekly_attribution(spark, tables, target_root=root, until=step)
    assert spark_rows(stopped.published) == spark_rows(weekly.run_weekly_attribution(spark, tables).published)


def test_quarters_publish_what_one_run_would(spark, data_dir):
    tables, root = f"{data_dir}/sf0.001", _run_root(spark)
    span = dict(first="2026-07-01", last="2026-12-31")
    skipped = spark_rows(weekly.backfill_quarters(spark, tables, root, **span))
    published = spark_rows(weekly.published_table(spark, root, "dev").read())
    single = weekly.run_weekly_attribution(spark, tables, start=span["first"], end=span["last"])
    assert published == spark_rows(single.published)
    assert [r[2:6] for r in skipped] == [r for r in sorted(spark_rows(single.skipped), key=[r[2:6] for r in skipped].index)]
    assert spark_rows(weekly.backfill_quarters(spark, tables, root, **span)) == skipped
    assert spark_rows(weekly.published_table(spark, root, "dev").read()) == published
