-- Raw NA DTC winback and first-companion orders per type and month since 2026-11-23.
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
          SELECT order_id, 'companion' AS t FROM fc)
SELECT t AS mta_order_type, CAST(year(o.order_created_date) AS INTEGER) AS year,
       CAST(month(o.order_created_date) AS INTEGER) AS month,
       count(DISTINCT o.order_id) AS raw_orders
FROM shop_orders o JOIN typed USING (order_id)
WHERE o.order_created_date >= DATE '2026-11-23' AND o.unified_region = 'NA'
  AND o.sales_channel = 'DTC'
GROUP BY ALL
