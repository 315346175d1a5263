"""Subscriber islands and their monthly metrics on hand-worked customers."""

from __future__ import annotations

from frames import d, table
from pyspark.sql import functions as F

from subtrack.operators import retention as R


def _history(spark):
    # Made-up status windows: customer 1 has a repeated window, a touching one and an
    # open one; customer 2 has two windows inside a long one; customer 3 one flicker.
    rows = [
        (1, "2024-01-10", "2024-02-10"), (1, "2024-01-10", "2024-02-10"),
        (1, "2024-02-10", "2024-03-05"), (1, "2024-04-15", None),
        (2, "2024-01-01", "2024-04-01"), (2, "2024-01-15", "2024-01-20"),
        (2, "2024-02-01", "2024-02-15"),
        (3, "2024-02-07", "2024-02-07"),
    ]
    return table(spark, "status_history", [
        {"customer_id": c, "subscription_id": 10 * c + i, "status": "ACTIVE",
         "start_date": d(s), "end_date": d(e) if e else None}
        for i, (c, s, e) in enumerate(rows)] + [
        {"customer_id": 2, "subscription_id": 99, "status": "PAUSED",
         "start_date": d("2024-05-01"), "end_date": None}])


def _customers(spark):
    return table(spark, "customer_accounts", [
        {"customer_id": c, "unified_region": "NA"} for c in (1, 2, 3)])


def test_islands_merge_touching_and_nested_windows(spark):
    got = sorted(tuple(r) for r in R.subscriber_islands(_history(spark)).collect())
    assert got == [
        (1, 1, d("2024-01-10"), d("2024-03-05"), False),
        (1, 2, d("2024-04-15"), None, False),
        (2, 1, d("2024-01-01"), d("2024-04-01"), False),
        (3, 1, d("2024-02-07"), d("2024-02-07"), True),
    ]


def test_flickers_can_be_dropped(spark):
    got = R.subscriber_islands(_history(spark), drop_flickers=True).collect()
    assert {r.customer_id for r in got} == {1, 2}
    assert not any(r.is_flicker for r in got)


def test_monthly_metrics_example(spark):
    months = R.island_months(R.subscriber_islands(_history(spark)), _customers(spark),
                             "2024-04-01")
    m = {r.month.month: r for r in R.monthly_metrics(months).collect()}
    assert [m[k].opening for k in (1, 2, 3, 4)] == [0, 2, 2, 1]
    assert [m[k].new for k in (1, 2, 3, 4)] == [2, 1, 0, 0]
    assert [m[k].returning for k in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert [m[k].churned for k in (1, 2, 3, 4)] == [0, 1, 1, 1]
    assert [m[k].active for k in (1, 2, 3, 4)] == [2, 2, 1, 1]
    assert [m[k].churn_rate for k in (1, 2, 3, 4)] == [None, 0.5, 0.5, 1.0]
    for r in m.values():
        assert r.opening + r.new + r.returning - r.churned == r.active


def test_tenure_bands(spark):
    months = R.island_months(R.subscriber_islands(_history(spark)), _customers(spark),
                             "2024-04-01")
    c2 = {r.month.month: (r.tenure_days, r.tenure_band)
          for r in months.where("customer_id = 2").collect()}
    assert c2[1] == (None, 0)
    assert c2[3] == (60, 1)
    assert c2[4] == (91, 2)


def test_continuity_holds(spark):
    months = R.island_months(R.subscriber_islands(_history(spark)), _customers(spark),
                             "2024-04-01")
    rows = R.check_continuity(R.monthly_metrics(months)).collect()
    assert rows and all(r.is_continuous for r in rows)


def test_quarter_rollup_uses_edge_months(spark):
    months = R.island_months(R.subscriber_islands(_history(spark)), _customers(spark),
                             "2024-04-01")
    q = {r.quarter.month: r for r in R.period_rollup(months, "2024-04-01").collect()}
    assert (q[1].opening, q[1].new, q[1].churned, q[1].active) == (0, 3, 2, 1)
    assert q[4].opening + q[4].new + q[4].returning - q[4].churned == q[4].active


def test_daily_flows_against_day_by_day_check(spark):
    # Made-up subscription windows: a plan swap without gap, a one-day gap, a flicker.
    hist = table(spark, "status_history", [
        {"customer_id": 1, "subscription_id": 1, "status": "ACTIVE",
         "start_date": d("2024-01-03"), "end_date": d("2024-01-06")},
        {"customer_id": 1, "subscription_id": 1, "status": "ACTIVE",
         "start_date": d("2024-01-06"), "end_date": d("2024-01-08")},
        {"customer_id": 1, "subscription_id": 1, "status": "ACTIVE",
         "start_date": d("2024-01-09"), "end_date": None},
        {"customer_id": 2, "subscription_id": 2, "status": "ACTIVE",
         "start_date": d("2023-12-20"), "end_date": d("2024-01-04")},
        {"customer_id": 2, "subscription_id": 3, "status": "ACTIVE",
         "start_date": d("2024-01-05"), "end_date": d("2024-01-05")},
    ])
    cust = table(spark, "customer_accounts", [{"customer_id": 1, "unified_region": "EU"},
                                              {"customer_id": 2, "unified_region": "EU"}])
    got = {r.day.day: (r.acquired, r.churned, r.active) for r in
           R.daily_subscription_flows(hist, cust, "2024-01-01", "2024-01-10").collect()}
    spans = [(1, 3, 8), (1, 9, 99), (2, -20, 4)]

    def active(day):
        return {s for s, a, b in spans if a <= day < b}

    for day in range(1, 11):
        now, before = active(day), active(day - 1)
        assert got[day] == (len(now - before), len(before - now), len(now)), day


def test_islands_do_not_depend_on_row_order(spark):
    # A flicker and an inverted window of the same start end alike once corrected.
    rows = [(c, c, "ACTIVE", d(a), d(b)) for c in range(2000) for a, b in (
        ("2024-01-01", "2024-01-10"), ("2024-02-01", "2024-02-01"), ("2024-02-01", "2024-01-20"),
        ("2024-02-01", "2024-02-07"))]
    history = spark.createDataFrame(
        rows, "customer_id long, subscription_id long, status string, start_date date, end_date date")
    for h in (history, history.repartition(7)):
        found = {(r.island_number, r.island_start, r.island_end, r.n) for r in R.subscriber_islands(h).groupBy(
            "island_number", "island_start", "island_end").agg(F.count("*").alias("n")).collect()}
        assert found == {(1, d("2024-01-01"), d("2024-01-10"), 2000), (2, d("2024-02-01"), d("2024-02-07"), 2000)}


def test_cohorts_keep_their_rows_and_can_rise_again(spark):
    # Made-up customer 4 has no region, starts in January and never comes back.
    history = _history(spark).union(table(spark, "status_history", [
        dict(customer_id=4, subscription_id=7, status="ACTIVE", start_date=d("2024-01-02"), end_date=d("2024-01-09"))]))
    islands = R.subscriber_islands(history)
    months = R.island_months(islands, _customers(spark), "2024-05-01")
    found = {(r.cohort_month.month, r.region, r.month.month): (r.months_since_start, r.cohort_size, r.active)
             for r in R.cohort_retention(islands, months, _customers(spark), "2024-05-01").collect()}
    january = [(0, 2, 2), (1, 2, 2), (2, 2, 1), (3, 2, 1), (4, 2, 1)]
    assert [found.pop((1, "NA", m)) for m in range(1, 6)] == january
    assert [found.pop((1, None, m)) for m in range(1, 6)] == [(k, 1, 0) for k in range(5)]
    assert found == {(2, "NA", m): (m - 2, 1, 0) for m in range(2, 6)}


def test_gap_causes_split_swaps_from_parallel_subscriptions(spark):
    windows = [(1, 1, "2024-01-01", "2024-03-01"), (1, 2, "2024-02-01", "2024-04-01"), (1, 3, "2024-04-01", None),
               (2, 4, "2024-02-05", "2024-02-05"), (3, 5, "2024-02-01", None)]
    history = table(spark, "status_history", [dict(
        customer_id=c, subscription_id=s, status="ACTIVE", start_date=d(a), end_date=b and d(b)) for c, s, a, b in windows])
    customers = table(spark, "customer_accounts", [dict(customer_id=1, unified_region="EU"),
                                                   dict(customer_id=2, unified_region="UK"), dict(customer_id=3)])
    found = R.retention_gap_causes(history, customers, "2024-01-01", "2024-12-31")
    assert sorted((r.region, r.month.month, *r[2:]) for r in found.collect()) == [
        ("EU", 1, 1, 0, 0, 1, 0, 0, 0, 0), ("EU", 2, 0, 0, 0, 1, 0, 0, 1, 0), ("EU", 3, 0, 0, 0, 0, 1, 0, 0, 1),
        ("EU", 4, 0, 0, 0, 1, 1, 1, 0, 0), ("UK", 2, 1, 1, 1, 0, 0, 0, 0, 0)]


def test_region_without_active_days_has_rows_of_zeros(spark):
    history = table(spark, "status_history", [
        dict(customer_id=1, subscription_id=1, status="PAUSED", start_date=d("2024-01-01")),
        dict(customer_id=1, subscription_id=2, status="ACTIVE", start_date=d("2024-01-02"), end_date=d("2024-01-02"))])
    customers = table(spark, "customer_accounts", [dict(customer_id=1, unified_region="CA")])
    found = R.daily_subscription_flows(history, customers, "2024-01-01", "2024-01-03").collect()
    assert [(r.region, r.acquired, r.churned, r.active) for r in found] == [("CA", 0, 0, 0)] * 3
