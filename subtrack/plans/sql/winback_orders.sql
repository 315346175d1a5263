-- Qualified orders 180+ days after the previous qualified order are winbacks.
WITH q AS (
  SELECT * FROM shop_orders WHERE order_id IN (
    SELECT order_id FROM order_lines
    WHERE is_qualified_product AND line_item_purchase_type IS NOT NULL
      AND line_item_purchase_type <> 'Free Gift')),
d AS (
  SELECT order_id, customer_id, order_created_ts,
         lag(order_id) OVER w AS prior_qualified_order_id,
         CAST(order_created_date - lag(order_created_date) OVER w AS INTEGER) AS days_since_prior
  FROM q WINDOW w AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id))
SELECT *, coalesce(days_since_prior >= 180, false) AS is_winback,
       CAST(1 + sum(CASE WHEN days_since_prior >= 180 THEN 1 ELSE 0 END) OVER (
         PARTITION BY customer_id ORDER BY order_created_ts, order_id
         ROWS UNBOUNDED PRECEDING) AS INTEGER) AS engagement_period
FROM d
