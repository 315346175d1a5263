"""Order transition flags and decision times on one hand-worked customer."""

from __future__ import annotations

from frames import table, ts
from subtrack.operators import portfolio as P
from subtrack.operators import sequences as Q
from subtrack.operators import transitions as X

BASE, PREMIUM, COMPANION = 11, 12, 13
# Made-up order sequence: (order id, [(variant, purchase type)]).
ORDERS = [
    (1, [(BASE, "Subscription")]),
    (2, [(BASE, "Subscription"), (PREMIUM, "Subscription")]),
    (3, [(PREMIUM, "OTP")]),
    (4, [(BASE, "OTP"), (COMPANION, "OTP")]),
    (5, [(COMPANION, "Subscription")]),
    (6, [(PREMIUM, "Subscription")]),
    (7, [(BASE, "Free Gift")]),
]


def _inputs(spark):
    orders = table(spark, "shop_orders", [
        {"order_id": o, "customer_id": 1, "order_created_ts": ts(f"2024-09-0{o} 12:00:00")}
        for o, _ in ORDERS])
    attrs = {BASE: ("Original", True, False), PREMIUM: ("Citrus", True, False),
             COMPANION: (None, False, True)}
    lines = table(spark, "order_lines", [
        {"order_id": o, "order_line_id": 100 * o + i, "product_variant_id": v,
         "flavor": attrs[v][0], "line_item_purchase_type": t, "is_qualified_product": True,
         "is_full_size_core": attrs[v][1], "is_full_size_companion": attrs[v][2]}
        for o, ls in ORDERS for i, (v, t) in enumerate(ls)])
    actions = table(spark, "subscription_actions", [
        {"action_id": 1, "customer_id": 1, "subscription_id": 5, "product_variant_id": PREMIUM,
         "action": "added", "order_type": "Sub", "action_created_ts": ts("2024-09-06 10:00:00")},
        {"action_id": 2, "customer_id": 1, "subscription_id": 5,
         "product_variant_id": COMPANION, "action": "removed", "order_type": "Sub",
         "action_created_ts": ts("2024-09-06 11:00:00")}])
    return orders, lines, actions


def _flags(spark):
    orders, lines, _ = _inputs(spark)
    fam = X.variant_families(lines)
    pairs = X.basket_pairs(orders, X.order_baskets(lines, fam))
    return X.order_flags(pairs, "2024-01-01 00:00:00")


def test_flags_per_order(spark):
    got = {r.order_id: {f for f in X.TRANSITION_FLAGS if r[f]} for r in _flags(spark).collect()}
    assert got == {
        1: set(), 2: {"upsell_sub"}, 3: set(),
        4: {"downgrade_otp", "companion_cross_sell_otp"}, 5: set(),
        6: {"core_cross_sell_sub"}, 7: set()}


def _times(spark, strict):
    orders, lines, actions = _inputs(spark)
    fam = X.variant_families(lines)
    assigned = Q.assign_actions(actions, Q.rank_orders(orders))
    placed = X.placed_order_actions(_flags(spark), X.label_actions(assigned, fam))
    return {r.order_id_adjusted: r for r in X.placed_transition_times(placed, strict).collect()}


def test_decision_time_default_lets_other_products_set_it(spark):
    got = _times(spark, strict=False)
    assert set(got) == {6}
    assert got[6].core_cross_sell_sub_ts == ts("2024-09-06 11:00:00")


def test_decision_time_strict_actions(spark):
    assert _times(spark, strict=True)[6].core_cross_sell_sub_ts == ts("2024-09-06 10:00:00")


def test_pending_edit_after_last_order(spark):
    orders, lines, _ = _inputs(spark)
    acts = table(spark, "subscription_actions", [
        {"action_id": 9, "customer_id": 1, "subscription_id": 5, "product_variant_id": COMPANION,
         "action": "added", "order_type": "OTP", "action_created_ts": ts("2024-09-09 09:00:00")}])
    assigned = Q.assign_actions(acts, Q.rank_orders(orders)).collect()[0]
    assert (assigned.order_id_adjusted, assigned.is_order_pending) == (-5, True)
    assert (assigned.prior_order_id, assigned.prior_order_rank_by_customer) == (7, 7)


def test_cross_sells_that_change_with_the_definition(spark):
    flags = P.PORTFOLIO_FLAGS

    def rows(key, held):
        fields = ", ".join([f"customer_id long, {key} long, is_order_pending boolean"]
                           + [f"{f} boolean" for f in flags] + [f"{f}_ts timestamp_ntz" for f in flags])
        return spark.createDataFrame([(1, o, False, *[f in h for f in flags], *[h.get(f) for f in flags])
                                      for o, h in held], fields)

    early, late = ts("2024-09-01 10:00:00"), ts("2024-09-02 10:00:00")
    old = rows("order_id_adjusted", [(1, {flags[0]: early, flags[1]: None}), (1, {flags[0]: late}), (2, {flags[2]: early})])
    new = rows("order_id", [(1, {flags[0]: late, flags[1]: early}), (3, {flags[3]: None})])
    found = {(r.order_id, r.cross_sell): (r.transition_ts, r.portfolio_ts, r.change)
             for r in P.cross_sell_changes(old, new).collect()}
    assert found == {(1, flags[0]): (late, late, "same"), (1, flags[1]): (None, early, "retimed"),
                     (2, flags[2]): (early, None, "dropped"), (3, flags[3]): (None, None, "new")}
