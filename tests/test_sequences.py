"""Day-split sequence operators against plain Python on random rows with heavy keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from frames import table

from subtrack.operators import retention as R
from subtrack.operators import sequences as Q

T0 = dt.datetime(2024, 1, 1)


def _orders(seed: int):
    rng = random.Random(seed)
    rows = []
    for oid in range(1, 400):
        # Key 1 holds most rows; many share a day and some share a timestamp.
        cust = 1 if rng.random() < 0.6 else rng.randint(2, 6)
        rows.append((oid, cust, T0 + dt.timedelta(hours=rng.randint(0, 24 * 20) // 3 * 3)))
    return rows


def test_sequence_links_match_sorted_order(spark):
    rows = _orders(5)
    df = spark.createDataFrame(rows, "order_id long, customer_id long, order_created_ts timestamp_ntz")
    got = {r.order_id: (r.order_rank, r.prior_order_id)
           for r in Q.rank_orders(df).collect()}
    want = {}
    for cust in {c for _, c, _ in rows}:
        mine = sorted((t, o) for o, c, t in rows if c == cust)
        for i, (_, o) in enumerate(mine):
            want[o] = (i + 1, mine[i - 1][1] if i else None)
    assert got == want


def test_running_count_matches_cumulative_sum(spark):
    rows = [(o, c, t, o % 3 == 0) for o, c, t in _orders(9)]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz, f boolean")
    got = {r.id: r.n for r in Q.running_count(df, "k", "ts", "id", "f", "n").collect()}
    want = {}
    for k in {c for _, c, _, _ in rows}:
        total = 0
        for t, o, f in sorted((t, o, f) for o, c, t, f in rows if c == k):
            total += f
            want[o] = total
    assert got == want


def test_islands_match_interval_union(spark):
    rng = random.Random(11)
    base = dt.date(2024, 1, 1)
    windows = []
    for _ in range(300):
        cust = 1 if rng.random() < 0.6 else rng.randint(2, 5)
        s = rng.randint(0, 120)
        e = None if rng.random() < 0.03 else s + rng.randint(-2, 15)
        windows.append((cust, base + dt.timedelta(s), None if e is None else base + dt.timedelta(e)))
    df = spark.createDataFrame(windows, "customer_id long, start_date date, end_date date")
    got = sorted((r.customer_id, r.island_start, r.island_end)
                 for r in R.merge_islands(df.distinct()).collect())
    far = dt.date(9999, 12, 31)
    want = []
    for cust in sorted({c for c, _, _ in windows}):
        spans = sorted({(s, far if e is None else max(s, e)) for c, s, e in windows if c == cust})
        cur = None
        for s, e in spans:
            if cur is None or s > cur[1]:
                if cur:
                    want.append((cust, cur[0], None if cur[1] == far else cur[1]))
                cur = [s, e]
            else:
                cur[1] = max(cur[1], e)
        want.append((cust, cur[0], None if cur[1] == far else cur[1]))
    assert got == sorted(want)
    numbers = R.merge_islands(df.distinct()).groupBy("customer_id").agg(
        F.max("island_number").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.m == r.n for r in numbers)


def test_assign_actions_match_next_order(spark):
    rng = random.Random(13)
    orders = _orders(17)
    odf = spark.createDataFrame(orders, "order_id long, customer_id long, order_created_ts timestamp_ntz")
    acts = []
    for aid in range(1, 300):
        cust = 1 if rng.random() < 0.6 else rng.randint(2, 7)
        acts.append({"action_id": aid, "customer_id": cust, "subscription_id": 100 + cust,
                     "product_variant_id": 1, "action": "added",
                     "action_created_ts": T0 + dt.timedelta(hours=rng.randint(0, 24 * 21) // 3 * 3)})
    adf = table(spark, "subscription_actions", acts)
    got = {r.action_id: (r.order_id_adjusted, r.is_order_pending, r.prior_order_id)
           for r in Q.assign_actions(adf, Q.rank_orders(odf)).collect()}
    want = {}
    for a in acts:
        mine = sorted((t, o) for o, c, t in orders if c == a["customer_id"])
        nxt = [(i, o) for i, (t, o) in enumerate(mine) if t >= a["action_created_ts"]]
        if nxt:
            i, o = nxt[0]
            want[a["action_id"]] = (o, False, mine[i - 1][1] if i else None)
        else:
            want[a["action_id"]] = (-a["subscription_id"], True, mine[-1][1] if mine else None)
    assert got == want
