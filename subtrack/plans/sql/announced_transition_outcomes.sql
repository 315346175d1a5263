-- Transitions announced by the edits before an order against those that the order shows.
WITH fam AS (
  SELECT DISTINCT product_variant_id,
         coalesce(is_full_size_core, false) AND (flavor IS NULL OR flavor = 'Original') AS b,
         coalesce(is_full_size_core AND flavor IN ('Citrus', 'Tropical', 'Berry'), false) AS p,
         coalesce(is_full_size_companion, false) AS c
  FROM order_lines
  WHERE is_qualified_product AND line_item_purchase_type IS NOT NULL
    AND line_item_purchase_type <> 'Free Gift'),
bk AS (
  SELECT l.order_id,
         coalesce(bool_or(l.line_item_purchase_type = 'OTP' AND f.b), false) AS bo,
         coalesce(bool_or(l.line_item_purchase_type = 'Subscription' AND f.b), false) AS bs,
         coalesce(bool_or(l.line_item_purchase_type = 'OTP' AND f.p), false) AS po,
         coalesce(bool_or(l.line_item_purchase_type = 'Subscription' AND f.p), false) AS ps,
         coalesce(bool_or(l.line_item_purchase_type = 'OTP' AND f.c), false) AS co,
         coalesce(bool_or(l.line_item_purchase_type = 'Subscription' AND f.c), false) AS cs
  FROM order_lines l LEFT JOIN fam f USING (product_variant_id)
  WHERE l.is_qualified_product GROUP BY l.order_id),
r AS (
  SELECT customer_id, order_id, order_created_ts,
         CAST(row_number() OVER w AS INTEGER) AS order_rank,
         lag(order_id) OVER w AS prior_order_id,
         lag(order_created_ts) OVER w AS prior_order_created_ts
  FROM shop_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)),
fl AS (
  SELECT r.*,
         coalesce(cur.po AND NOT pr.po AND pr.bo, false) AS upsell_otp,
         coalesce(cur.ps AND NOT pr.ps AND pr.bs, false) AS upsell_sub,
         coalesce(cur.bo AND NOT pr.bo AND pr.po, false) AS downgrade_otp,
         coalesce(cur.bs AND NOT pr.bs AND pr.ps, false) AS downgrade_sub,
         coalesce((cur.bo OR cur.po) AND NOT (pr.bo OR pr.po) AND pr.co, false) AS core_cross_sell_otp,
         coalesce((cur.bs OR cur.ps) AND NOT (pr.bs OR pr.ps) AND pr.cs, false) AS core_cross_sell_sub,
         coalesce(cur.co AND NOT pr.co AND (pr.bo OR pr.po), false) AS companion_cross_sell_otp,
         coalesce(cur.cs AND NOT pr.cs AND (pr.bs OR pr.ps), false) AS companion_cross_sell_sub
  FROM r LEFT JOIN bk cur ON cur.order_id = r.order_id
  LEFT JOIN bk pr ON pr.order_id = r.prior_order_id
  WHERE r.order_created_ts >= TIMESTAMP '2024-08-01 00:00:00'),
a AS (SELECT DISTINCT * FROM subscription_actions WHERE action_created_ts IS NOT NULL),
nx AS (
  SELECT a.action_id, r.* FROM a JOIN r ON r.customer_id = a.customer_id
    AND r.order_created_ts >= a.action_created_ts
  QUALIFY row_number() OVER (PARTITION BY a.action_id ORDER BY r.order_created_ts, r.order_id) = 1),
lt AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_rank DESC) = 1),
asg AS (
  SELECT a.action_id, a.customer_id, a.product_variant_id, a.action, a.order_type,
         a.action_created_ts,
         CASE WHEN nx.order_id IS NULL THEN -a.subscription_id ELSE nx.order_id END AS oid,
         nx.order_id IS NULL AS pend,
         CASE WHEN nx.order_id IS NULL THEN lt.order_id ELSE nx.prior_order_id END AS prior_order_id,
         CASE WHEN nx.order_id IS NULL THEN lt.order_created_ts ELSE nx.prior_order_created_ts END
           AS prior_order_created_ts
  FROM a LEFT JOIN nx ON nx.action_id = a.action_id LEFT JOIN lt ON lt.customer_id = a.customer_id),
lab AS (
  SELECT asg.*, CASE WHEN f.b THEN asg.action END AS ba, CASE WHEN f.p THEN asg.action END AS pa,
         CASE WHEN f.c THEN asg.action END AS ca
  FROM asg LEFT JOIN fam f USING (product_variant_id)),
x AS (
  SELECT fl.customer_id, fl.order_id, 'upsell_otp' AS product_action, fl.upsell_otp AS placed,
         max(CASE WHEN lab.pa = 'added' AND NOT pr.po AND pr.bo AND lab.order_type = 'OTP'
                  THEN lab.action_created_ts END) AS announced_ts
  FROM fl LEFT JOIN bk pr ON pr.order_id = fl.prior_order_id
  LEFT JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend
  WHERE fl.prior_order_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT fl.customer_id, fl.order_id, 'upsell_sub' AS product_action, fl.upsell_sub AS placed,
         max(CASE WHEN lab.pa = 'added' AND NOT pr.ps AND pr.bs AND lab.order_type = 'Sub'
                  THEN lab.action_created_ts END) AS announced_ts
  FROM fl LEFT JOIN bk pr ON pr.order_id = fl.prior_order_id
  LEFT JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend
  WHERE fl.prior_order_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT fl.customer_id, fl.order_id, 'downgrade_otp' AS product_action, fl.downgrade_otp AS placed,
         max(CASE WHEN lab.ba = 'added' AND NOT pr.bo AND pr.po AND lab.order_type = 'OTP'
                  THEN lab.action_created_ts END) AS announced_ts
  FROM fl LEFT JOIN bk pr ON pr.order_id = fl.prior_order_id
  LEFT JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend
  WHERE fl.prior_order_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT fl.customer_id, fl.order_id, 'downgrade_sub' AS product_action, fl.downgrade_sub AS placed,
         max(CASE WHEN lab.ba = 'added' AND NOT pr.bs AND pr.ps AND lab.order_type = 'Sub'
                  THEN lab.action_created_ts END) AS announced_ts
  FROM fl LEFT JOIN bk pr ON pr.order_id = fl.prior_order_id
  LEFT JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend
  WHERE fl.prior_order_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT fl.customer_id, fl.order_id, 'core_cross_sell_otp' AS product_action, fl.core_cross_sell_otp AS placed,
         max(CASE WHEN (coalesce(lab.ba = 'added', false) OR coalesce(lab.pa = 'added', false)) AND NOT pr.bo AND NOT pr.po AND pr.co AND lab.order_type = 'OTP'
                  THEN lab.action_created_ts END) AS announced_ts
  FROM fl LEFT JOIN bk pr ON pr.order_id = fl.prior_order_id
  LEFT JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend
  WHERE fl.prior_order_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT fl.customer_id, fl.order_id, 'core_cross_sell_sub' AS product_action, fl.core_cross_sell_sub AS placed,
         max(CASE WHEN (coalesce(lab.ba = 'added', false) OR coalesce(lab.pa = 'added', false)) AND NOT pr.bs AND NOT pr.ps AND pr.cs AND lab.order_type = 'Sub'
                  THEN lab.action_created_ts END) AS announced_ts
  FROM fl LEFT JOIN bk pr ON pr.order_id = fl.prior_order_id
  LEFT JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend
  WHERE fl.prior_order_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT fl.customer_id, fl.order_id, 'companion_cross_sell_otp' AS product_action, fl.companion_cross_sell_otp AS placed,
         max(CASE WHEN lab.ca = 'added' AND NOT pr.co AND (pr.bo OR pr.po) AND lab.order_type = 'OTP'
                  THEN lab.action_created_ts END) AS announced_ts
  FROM fl LEFT JOIN bk pr ON pr.order_id = fl.prior_order_id
  LEFT JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend
  WHERE fl.prior_order_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT fl.customer_id, fl.order_id, 'companion_cross_sell_sub' AS product_action, fl.companion_cross_sell_sub AS placed,
         max(CASE WHEN lab.ca = 'added' AND NOT pr.cs AND (pr.bs OR pr.ps) AND lab.order_type = 'Sub'
                  THEN lab.action_created_ts END) AS announced_ts
  FROM fl LEFT JOIN bk pr ON pr.order_id = fl.prior_order_id
  LEFT JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend
  WHERE fl.prior_order_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, order_id, product_action, announced_ts IS NOT NULL AS announced, placed, announced_ts,
       CASE WHEN announced_ts IS NULL THEN 'unannounced' WHEN placed THEN 'kept' ELSE 'dropped' END AS outcome
FROM x WHERE placed OR announced_ts IS NOT NULL
