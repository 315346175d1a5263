-- Engagement periods of qualified orders; a winback (180+ days) opens a new one.
WITH q AS (
  SELECT * FROM shop_orders WHERE order_id IN (
    SELECT order_id FROM order_lines
    WHERE is_qualified_product AND line_item_purchase_type IS NOT NULL
      AND line_item_purchase_type <> 'Free Gift')),
d AS (
  SELECT order_id, customer_id, order_created_ts,
         order_created_date - lag(order_created_date) OVER w AS gap
  FROM q WINDOW w AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)),
p AS (
  SELECT *, 1 + sum(CASE WHEN gap >= 180 THEN 1 ELSE 0 END) OVER (
           PARTITION BY customer_id ORDER BY order_created_ts, order_id
           ROWS UNBOUNDED PRECEDING) AS engagement_period
  FROM d)
SELECT customer_id, CAST(engagement_period AS INTEGER) AS engagement_period,
       arg_min(order_id, (order_created_ts, order_id)) AS first_order_id,
       min(order_created_ts) AS period_start_ts, max(order_created_ts) AS last_order_ts,
       count(*) AS orders
FROM p GROUP BY customer_id, engagement_period
