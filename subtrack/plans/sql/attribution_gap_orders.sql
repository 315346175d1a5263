-- Orders whose count in the channel attribution differs from the raw count, with the cause.
WITH q AS (
  SELECT * FROM shop_orders WHERE order_id IN (
    SELECT order_id FROM order_lines
    WHERE is_qualified_product AND line_item_purchase_type IS NOT NULL
      AND line_item_purchase_type <> 'Free Gift')),
wb AS (
  SELECT order_id FROM (
    SELECT order_id, order_created_date - lag(order_created_date) OVER (
             PARTITION BY customer_id ORDER BY order_created_ts, order_id) AS gap FROM q)
  WHERE gap >= 180),
fc AS (
  SELECT order_id FROM (
    SELECT o.order_id, row_number() OVER (PARTITION BY o.customer_id
                                          ORDER BY o.order_created_ts, o.order_id) AS rn
    FROM shop_orders o WHERE o.order_id IN (
      SELECT order_id FROM order_lines
      WHERE is_full_size_companion AND is_qualified_product
        AND line_item_purchase_type IS NOT NULL AND line_item_purchase_type <> 'Free Gift'))
  WHERE rn = 1),
typed AS (SELECT order_id, 'winback' AS t FROM wb UNION ALL
          SELECT order_id, 'companion' AS t FROM fc),
o AS (SELECT order_id, order_created_date AS order_date FROM shop_orders
      WHERE order_created_date >= DATE '2024-01-01' AND unified_region = 'NA' AND sales_channel = 'DTC'),
p AS (SELECT DISTINCT order_id, mta_order_type AS t,
             coalesce(nullif(unified_attribution_key_touchpoints, ''), 'Missing from tracking') AS k,
             marketing_channel_touchpoints AS c
      FROM order_touchpaths WHERE mta_order_type IN ('winback', 'companion')),
n AS (SELECT order_id, t, count(*) AS attributed FROM p GROUP BY ALL),
g AS (SELECT o.order_id, k.t AS mta_order_type, o.order_date,
             CAST((o.order_id, k.t) IN (SELECT (order_id, t) FROM typed) AS BIGINT) AS raw_orders,
             coalesce(n.attributed, 0) AS attributed
      FROM o CROSS JOIN (VALUES ('winback'), ('companion')) k(t)
      LEFT JOIN n ON n.order_id = o.order_id AND n.t = k.t)
SELECT *, attributed - raw_orders AS difference,
       CASE WHEN raw_orders = 0 THEN 'not_raw' WHEN attributed > 1 THEN 'several_paths'
            WHEN order_id IN (SELECT order_id FROM order_touchpaths) THEN 'other_type' ELSE 'no_path' END AS cause
FROM g WHERE raw_orders <> attributed
