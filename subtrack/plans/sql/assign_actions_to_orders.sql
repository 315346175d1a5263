-- Each cart edit tied to its customer's earliest order at or after it, else pending.
WITH r AS (
  SELECT customer_id, order_id, order_created_ts,
         row_number() OVER w AS rk, lag(order_id) OVER w AS pid,
         lag(order_created_ts) OVER w AS pts
  FROM shop_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)),
a AS (SELECT DISTINCT * FROM subscription_actions WHERE action_created_ts IS NOT NULL),
nx AS (
  SELECT a.action_id, r.* FROM a JOIN r ON r.customer_id = a.customer_id
    AND r.order_created_ts >= a.action_created_ts
  QUALIFY row_number() OVER (PARTITION BY a.action_id ORDER BY r.order_created_ts, r.order_id) = 1),
lt AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rk DESC) = 1)
SELECT a.action_id, a.customer_id, a.subscription_id, a.product_variant_id, a.action,
       a.order_type, a.action_created_ts,
       CASE WHEN nx.order_id IS NULL THEN -a.subscription_id ELSE nx.order_id END
         AS order_id_adjusted,
       nx.order_id IS NULL AS is_order_pending,
       nx.order_created_ts,
       CAST(nx.rk AS INTEGER) AS current_order_rank_by_customer,
       CASE WHEN nx.order_id IS NULL THEN lt.order_id ELSE nx.pid END AS prior_order_id,
       CASE WHEN nx.order_id IS NULL THEN lt.order_created_ts ELSE nx.pts END
         AS prior_order_created_ts,
       CAST(CASE WHEN nx.order_id IS NULL THEN lt.rk
                 WHEN nx.rk > 1 THEN nx.rk - 1 END AS INTEGER) AS prior_order_rank_by_customer
FROM a LEFT JOIN nx ON nx.action_id = a.action_id
LEFT JOIN lt ON lt.customer_id = a.customer_id
