-- Orders paired with placed-order cart edits strictly since the prior order.
WITH lm AS (
  SELECT DISTINCT product_variant_id,
         coalesce(is_core AND is_qualified_product AND line_item_purchase_type <> 'Free Gift', false) AS core,
         coalesce(is_companion AND line_item_purchase_type <> 'Free Gift', false) AS comp
  FROM order_lines),
r AS (
  SELECT customer_id, order_id, order_created_ts,
         row_number() OVER w AS rk, lag(order_id) OVER w AS prior_order_id,
         lag(order_created_ts) OVER w AS prior_order_created_ts
  FROM shop_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)),
cur AS (
  SELECT order_id,
         bool_or(coalesce(is_core AND is_qualified_product AND line_item_purchase_type <> 'Free Gift', false) AND line_item_purchase_type = 'OTP') AS core_otp,
         bool_or(coalesce(is_core AND is_qualified_product AND line_item_purchase_type <> 'Free Gift', false) AND line_item_purchase_type = 'Subscription') AS core_sub,
         bool_or(coalesce(is_companion AND line_item_purchase_type <> 'Free Gift', false) AND line_item_purchase_type = 'OTP') AS companion_otp,
         bool_or(coalesce(is_companion AND line_item_purchase_type <> 'Free Gift', false) AND line_item_purchase_type = 'Subscription') AS companion_sub
  FROM order_lines GROUP BY order_id),
pc AS (
  SELECT r.*, coalesce(c.core_otp, false) AS core_otp, coalesce(c.core_sub, false) AS core_sub,
         coalesce(c.companion_otp, false) AS companion_otp,
         coalesce(c.companion_sub, false) AS companion_sub
  FROM r LEFT JOIN cur c USING (order_id)),
op AS (
  SELECT a.*,
         coalesce((SELECT bool_or(b.core_otp OR b.core_sub) FROM pc b
                   WHERE b.customer_id = a.customer_id AND b.rk < a.rk), false) AS held_core,
         coalesce((SELECT bool_or(b.companion_otp OR b.companion_sub) FROM pc b
                   WHERE b.customer_id = a.customer_id AND b.rk < a.rk), false) AS held_comp
  FROM pc a),
port AS (
  SELECT order_id, customer_id, order_created_ts, prior_order_id, prior_order_created_ts,
         struct_pack(core_otp := core_otp, core_sub := core_sub, companion_otp := companion_otp,
                     companion_sub := companion_sub) AS current_portfolio,
         struct_pack(core_product := held_core, companion_product := held_comp) AS prior_portfolio,
         core_otp AND NOT held_core AND held_comp AS core_cross_sell_otp,
         core_sub AND NOT held_core AND held_comp AS core_cross_sell_sub,
         companion_otp AND NOT held_comp AND held_core AS companion_cross_sell_otp,
         companion_sub AND NOT held_comp AND held_core AS companion_cross_sell_sub,
         core_otp OR core_sub OR held_core AS all_core,
         companion_otp OR companion_sub OR held_comp AS all_comp
  FROM op),
a AS (SELECT DISTINCT * FROM subscription_actions WHERE action_created_ts IS NOT NULL),
nx AS (
  SELECT a.action_id, r.* FROM a JOIN r ON r.customer_id = a.customer_id
    AND r.order_created_ts >= a.action_created_ts
  QUALIFY row_number() OVER (PARTITION BY a.action_id ORDER BY r.order_created_ts, r.order_id) = 1),
lab AS (
  SELECT a.action_id, a.customer_id, a.action, a.order_type, a.action_created_ts,
         CASE WHEN nx.order_id IS NULL THEN -a.subscription_id ELSE nx.order_id END AS order_id_adjusted,
         nx.order_id IS NULL AS pend,
         CASE WHEN lm.core THEN a.action END AS core_action,
         CASE WHEN lm.comp THEN a.action END AS companion_action
  FROM a LEFT JOIN nx ON nx.action_id = a.action_id
  LEFT JOIN lm ON lm.product_variant_id = a.product_variant_id),
btw AS (
  SELECT p.order_id, p.customer_id, p.order_created_ts, p.prior_order_id, p.prior_order_created_ts,
         p.core_cross_sell_otp, p.core_cross_sell_sub, p.companion_cross_sell_otp,
         p.companion_cross_sell_sub, l.action_id, l.action_created_ts, l.order_type,
         l.core_action, l.companion_action
  FROM port p JOIN lab l ON l.customer_id = p.customer_id AND NOT l.pend
   AND p.prior_order_created_ts < l.action_created_ts
   AND l.action_created_ts < p.order_created_ts),
placed AS (
  SELECT order_id, customer_id, order_created_ts, false AS is_order_pending, prior_order_id,
         prior_order_created_ts, core_cross_sell_otp, core_cross_sell_sub,
         companion_cross_sell_otp, companion_cross_sell_sub,
         max(CASE WHEN core_cross_sell_otp AND core_action = 'added' AND order_type = 'OTP' THEN action_created_ts
                  WHEN core_cross_sell_otp THEN order_created_ts END) AS core_cross_sell_otp_ts,
         max(CASE WHEN core_cross_sell_sub AND core_action = 'added' AND order_type = 'Sub' THEN action_created_ts
                  WHEN core_cross_sell_sub THEN order_created_ts END) AS core_cross_sell_sub_ts,
         max(CASE WHEN companion_cross_sell_otp AND companion_action = 'added' AND order_type = 'OTP' THEN action_created_ts
                  WHEN companion_cross_sell_otp THEN order_created_ts END) AS companion_cross_sell_otp_ts,
         max(CASE WHEN companion_cross_sell_sub AND companion_action = 'added' AND order_type = 'Sub' THEN action_created_ts
                  WHEN companion_cross_sell_sub THEN order_created_ts END) AS companion_cross_sell_sub_ts
  FROM btw GROUP BY ALL),
pairs AS (
  SELECT l.action_id, l.customer_id, l.order_id_adjusted, l.action_created_ts, l.order_type,
         l.core_action, l.companion_action, p.order_id AS prior_order_id,
         p.order_created_ts AS prior_order_created_ts, p.all_core, p.all_comp
  FROM lab l JOIN port p ON p.customer_id = l.customer_id
   AND p.order_created_ts < l.action_created_ts
  WHERE l.pend
  QUALIFY p.order_created_ts = max(p.order_created_ts) OVER (PARTITION BY l.customer_id)),
held_asof AS (
  SELECT action_id, customer_id, order_id_adjusted, action_created_ts, order_type, core_action,
         companion_action, prior_order_id, prior_order_created_ts,
         struct_pack(core_product := all_core, companion_product := all_comp) AS held
  FROM pairs
  UNION ALL
  SELECT l.action_id, l.customer_id, l.order_id_adjusted, l.action_created_ts, l.order_type,
         l.core_action, l.companion_action, CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP),
         struct_pack(core_product := false, companion_product := false)
  FROM lab l WHERE l.pend AND NOT EXISTS (
    SELECT 1 FROM port p WHERE p.customer_id = l.customer_id
      AND p.order_created_ts < l.action_created_ts)),
pflags AS (
  SELECT DISTINCT order_id_adjusted AS order_id, customer_id,
         CAST(NULL AS TIMESTAMP) AS order_created_ts, true AS is_order_pending, prior_order_id,
         prior_order_created_ts, action_created_ts,
         coalesce(core_action = 'added' AND order_type = 'OTP' AND NOT held.core_product AND held.companion_product, false) AS core_cross_sell_otp,
         coalesce(core_action = 'added' AND order_type = 'Sub' AND NOT held.core_product AND held.companion_product, false) AS core_cross_sell_sub,
         coalesce(companion_action = 'added' AND order_type = 'OTP' AND NOT held.companion_product AND held.core_product, false) AS companion_cross_sell_otp,
         coalesce(companion_action = 'added' AND order_type = 'Sub' AND NOT held.companion_product AND held.core_product, false) AS companion_cross_sell_sub
  FROM held_asof WHERE core_action = 'added' OR companion_action = 'added'),
ptimes AS (
  SELECT order_id, customer_id, order_created_ts, is_order_pending, prior_order_id,
         prior_order_created_ts, core_cross_sell_otp, core_cross_sell_sub,
         companion_cross_sell_otp, companion_cross_sell_sub,
         max(CASE WHEN core_cross_sell_otp THEN action_created_ts END) AS core_cross_sell_otp_ts,
         max(CASE WHEN core_cross_sell_sub THEN action_created_ts END) AS core_cross_sell_sub_ts,
         min(CASE WHEN companion_cross_sell_otp THEN action_created_ts END) AS companion_cross_sell_otp_ts,
         max(CASE WHEN companion_cross_sell_sub THEN action_created_ts END) AS companion_cross_sell_sub_ts
  FROM pflags GROUP BY ALL),
build AS (
  SELECT order_id, customer_id, order_created_ts, is_order_pending, prior_order_id,
         prior_order_created_ts, bool_or(core_cross_sell_otp) AS core_cross_sell_otp,
         bool_or(core_cross_sell_sub) AS core_cross_sell_sub,
         bool_or(companion_cross_sell_otp) AS companion_cross_sell_otp,
         bool_or(companion_cross_sell_sub) AS companion_cross_sell_sub,
         max(core_cross_sell_otp_ts) AS core_cross_sell_otp_ts,
         max(core_cross_sell_sub_ts) AS core_cross_sell_sub_ts,
         max(companion_cross_sell_otp_ts) AS companion_cross_sell_otp_ts,
         max(companion_cross_sell_sub_ts) AS companion_cross_sell_sub_ts
  FROM (SELECT * FROM placed UNION ALL SELECT * FROM ptimes)
  GROUP BY order_id, customer_id, order_created_ts, is_order_pending, prior_order_id,
           prior_order_created_ts)
SELECT * FROM btw
