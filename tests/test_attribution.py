"""Channel models on the worked example and path cleaning rules."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import table
from subtrack.functions import paths as PF
from subtrack.operators import attribution as A
from subtrack.operators import paths as P

DAY = dt.date(2026, 12, 1)


def _modelable(spark, rows):
    return spark.createDataFrame(
        [(DAY, "NA", "winback", p, p, c, n) for p, c, n in rows],
        "order_date date, region string, mta_order_type string, "
        "unified_attribution_key_touchpoints string, model_path string, converted long, "
        "non_converted long")


EXAMPLE = [("A > B", 3, 1), ("B", 1, 3), ("A > B > A", 2, 0)]


def _by_channel(df, col):
    return {r.unified_attribution_key: r[col] for r in df.collect()}


def test_removal_effects_exact(spark):
    eff = _by_channel(A.removal_effects(A.transition_matrix(_modelable(spark, EXAMPLE))),
                      "removal_effect")
    assert eff["A"] == pytest.approx(11 / 15, abs=1e-12)
    assert eff["B"] == pytest.approx(3 / 4, abs=1e-12)


def test_iterative_effects_agree(spark):
    m = A.transition_matrix(_modelable(spark, EXAMPLE))
    eff = _by_channel(A.removal_effects_iterative(m), "removal_effect")
    assert eff["A"] == pytest.approx(11 / 15, rel=1e-9)
    assert eff["B"] == pytest.approx(3 / 4, rel=1e-9)


def test_markov_and_heuristic_credit(spark):
    mod = _modelable(spark, EXAMPLE)
    markov = _by_channel(A.markov_credit(mod, A.removal_effects(A.transition_matrix(mod))),
                         "markov_conversions")
    assert markov["A"] == pytest.approx(264 / 89)
    assert markov["B"] == pytest.approx(270 / 89)
    h = {r.unified_attribution_key: r for r in A.heuristic_credits(mod).collect()}
    assert (h["A"].first_touch_conversions, h["B"].first_touch_conversions) == (5, 1)
    assert (h["A"].last_touch_conversions, h["B"].last_touch_conversions) == (2, 4)
    assert h["A"].linear_touch_conversions == pytest.approx(17 / 6)
    assert h["B"].linear_touch_conversions == pytest.approx(19 / 6)


def test_simulated_credit_close_to_exact(spark):
    mod = _modelable(spark, EXAMPLE)
    sim = _by_channel(A.markov_credit(mod, A.simulated_removal_effects(
        A.transition_matrix(mod), journeys=100_000, seed=7)), "markov_conversions")
    assert abs(sim["A"] - 264 / 89) <= 0.02 * 6
    assert abs(sim["B"] - 270 / 89) <= 0.02 * 6
    assert sum(sim.values()) == pytest.approx(6, rel=1e-9)


def test_transition_probabilities_sum_to_one(spark):
    m = A.transition_matrix(_modelable(spark, EXAMPLE))
    totals = {}
    for r in m.collect():
        totals[r.from_state] = totals.get(r.from_state, 0) + r.probability
    assert all(v == pytest.approx(1.0) for v in totals.values())


def test_path_cleaning_rules(spark):
    # Made-up key paths covering each cleaning rule.
    paths = [None, "", "None", "A > Missing from tracking", "missing from tracking > Email",
             "Direct > Direct", "Direct > A > Direct > B > Direct", "Paid Direct > Email"]
    combined = spark.createDataFrame(
        [("winback", p, "x", DAY, "NA", 1, 0) for p in paths],
        "mta_order_type string, unified_attribution_key_touchpoints string, "
        "marketing_channel_touchpoints string, order_date date, region string, "
        "converted long, non_converted long")
    combined = combined.withColumn(
        "unified_attribution_key_touchpoints",
        PF.fill_missing(combined["unified_attribution_key_touchpoints"]))
    got = {r.source_key_path: (r.unified_attribution_key_touchpoints, r.mfr, r.direct_only)
           for r in P.clean_paths(combined).collect()}
    assert got["Missing from tracking"][1] == 1
    assert got["None"] == ("Missing from tracking", 1, 0)
    assert got["A > Missing from tracking"][1] == 1
    assert got["missing from tracking > Email"][1] == 0
    assert got["Direct > Direct"] == ("Direct > Direct", 0, 1)
    assert got["Direct > A > Direct > B > Direct"][0] == "Direct > A > Direct > B"
    model = {r.unified_attribution_key_touchpoints: r.model_path
             for r in P.modelable_paths(P.clean_paths(combined)).collect()}
    assert model["Direct > A > Direct > B"] == "A > B"
    assert model["Paid Direct > Email"] == "Paid Email"


def _paths(spark, rows):
    return spark.createDataFrame(
        [("winback", p, p, DAY, "NA", n, 0) for p, n in rows],
        "mta_order_type string, unified_attribution_key_touchpoints string, marketing_channel_touchpoints string, "
        "order_date date, region string, converted long, non_converted long")


def _report(spark, rows):
    cleaned = P.clean_paths(_paths(spark, rows))
    modelable = P.modelable_paths(cleaned)
    markov = A.markov_credit(modelable, A.removal_effects(A.transition_matrix(modelable)))
    return A.attribution_report(markov, A.heuristic_credits(modelable), P.passthrough_buckets(cleaned))


def test_modelled_channel_shares_the_row_of_its_bucket(spark):
    # The double space keeps the last step from being cut, so it is modelled as "Direct".
    found = {r.unified_attribution_key: r for r in _report(spark, [("Email >  Direct", 2), ("Direct", 3)]).collect()}
    assert set(found) == {"Email", "Direct", "Missing from tracking"}
    assert found["Direct"].last_touch_conversions == 5 and found["Direct"].markov_conversions == pytest.approx(4)
    assert found["Direct"].removal_effects == 1 and found["Missing from tracking"].removal_effects is None


def test_channel_revenue_adds_up_to_the_orders(spark):
    orders = table(spark, "shop_orders", [
        dict(order_id=k, order_created_date=DAY, unified_region="NA", sales_channel="DTC", order_total=v, currency=c)
        for k, v, c in ((1, 60.0, "USD"), (2, None, "USD"), (3, 30.0, None))])
    # Order 1 has two paths and counts once.
    paths = table(spark, "order_touchpaths", [
        dict(order_id=k, mta_order_type="winback", unified_attribution_key_touchpoints=p)
        for k, p in ((1, "A"), (1, "B"), (2, "A"), (3, "Direct"))])
    revenue = P.slice_revenue(orders, paths, "2026-01-01")
    assert {(r.currency, r.revenue) for r in revenue.collect()} == {("USD", 60.0), (None, 30.0)}
    found = {(r.currency, r.unified_attribution_key): r for r in A.channel_revenue(
        _report(spark, [("A", 2), ("B", 1), ("Direct", 1)]), revenue).collect()}
    assert found["USD", "A"].markov_revenue == pytest.approx(30) and found[None, "B"].first_touch_revenue == 7.5
    assert found["USD", "Missing from tracking"].linear_touch_revenue == 0
    assert sum(r.markov_revenue for r in found.values()) == pytest.approx(90)


def test_unsettled_chain_is_an_error(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(A, "MAX_STEPS", 2)
    edges = pd.DataFrame([("(start)", "A", 1.0)], columns=["from_state", "to_state", "probability"])
    edges = pd.concat([edges.assign(from_state=A._START), pd.DataFrame(
        [("A", "A", 0.9), ("A", A._CONVERSION, 0.1)], columns=edges.columns)], ignore_index=True)
    for column in A.SLICE:
        edges[column] = "x"
    edges["_remove"] = [["A"]] * len(edges)
    with pytest.raises(RuntimeError):
        A._propagate(edges)
