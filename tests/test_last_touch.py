"""Last-touch selection on the worked window and the bucketed range join."""

from __future__ import annotations

import datetime as dt
import random

from frames import table, ts
from subtrack.operators import last_touch as L


def test_last_non_direct_touch_example(spark):
    conv = spark.createDataFrame(
        [("1-2", 1, ts("2024-01-01 00:00:00"), ts("2024-01-10 12:00:00"))],
        "cust_order_id string, customer_id long, prior_order_created_ts timestamp_ntz, "
        "max_action_timestamp timestamp_ntz")
    persons = spark.createDataFrame([(1, 7)], "customer_id long, person_id long")
    # Made-up touches of web id 7 around the window (Jan 1 00:00, Jan 10 12:00].
    rows = [("2024-01-01 00:00:00", "Email"), ("2024-01-03 09:00:00", "Search"),
            ("2024-01-03 17:00:00", "Search"), ("2024-01-08 08:00:00", "Unmapped"),
            ("2024-01-10 12:00:00", "Direct"), ("2024-01-11 08:00:00", "Social")]
    touches = table(spark, "touches", [
        {"touch_id": i, "person_id": 7, "event_occurred_ts": ts(t),
         "event_occurred_date": ts(t).date(), "attribution_source_sk": s}
        for i, (t, s) in enumerate(rows)])
    sources = table(spark, "attribution_sources", [
        {"attribution_source_sk": k} for k in ("Direct", "Email", "Search", "Social")])
    daily = L.dedupe_daily(L.touches_in_window(conv, persons, touches, ("cust_order_id",),
                                               "max_action_timestamp", bucket_days=3),
                           ("cust_order_id",))
    kept = sorted((r.event_occurred_ts, r.attribution_source_sk) for r in daily.collect())
    assert kept == [(ts("2024-01-03 17:00:00"), "Search"), (ts("2024-01-08 08:00:00"), "Unmapped"),
                    (ts("2024-01-10 12:00:00"), "Direct")]
    best = L.last_non_direct(daily, sources, ("cust_order_id",)).collect()[0]
    assert (best.event_occurred_ts, best.attribution_source_sk) == (
        ts("2024-01-03 17:00:00"), "Search")
    raw = L.raw_last_touch(daily).collect()[0]
    assert raw.attribution_source_sk == "Direct"


def test_bucketed_range_join_equals_brute_force(spark):
    rng = random.Random(3)
    windows, touches = [], []
    for w in range(60):
        lo = None if w % 7 == 0 else rng.randint(0, 400)
        hi = rng.randint(0, 500)
        windows.append((w, rng.randint(1, 4), lo, hi))
    for t in range(400):
        touches.append((t, rng.randint(1, 4), rng.randint(0, 500)))

    def at(step):
        return None if step is None else ts("2024-01-01 00:00:00") + dt.timedelta(hours=step * 5)

    wdf = spark.createDataFrame([(w, p, at(lo), at(hi)) for w, p, lo, hi in windows],
                                "w long, person_id long, lo timestamp_ntz, hi timestamp_ntz")
    tdf = spark.createDataFrame(
        [(t, p, at(x), at(x).date(), "s") for t, p, x in touches],
        "touch_id long, person_id long, event_occurred_ts timestamp_ntz, "
        "event_occurred_date date, attribution_source_sk string")
    got = sorted((r.w, r.touch_id) for r in L.range_join_touches(
        wdf, tdf, "lo", "hi", bucket_days=2,
        touch_cols=("touch_id", "person_id", "event_occurred_ts")).collect())
    want = sorted((w, t) for w, p, lo, hi in windows for t, q, x in touches
                  if p == q and (lo is None or x > lo) and x <= hi)
    assert got == want
