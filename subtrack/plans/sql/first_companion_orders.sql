-- Each customer's earliest order holding a qualified, non-gift full-size companion line.
WITH c AS (
  SELECT DISTINCT o.customer_id, o.order_id, o.order_created_ts
  FROM shop_orders o JOIN order_lines l USING (order_id)
  WHERE l.is_full_size_companion AND l.is_qualified_product
    AND l.line_item_purchase_type IS NOT NULL AND l.line_item_purchase_type <> 'Free Gift')
SELECT customer_id, order_id, order_created_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_created_ts, order_id) AS rn
  FROM c) WHERE rn = 1
