-- Touch paths of winback and first-companion orders since the customer's previous order.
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
    SELECT order_id, row_number() OVER (PARTITION BY customer_id
                                        ORDER BY order_created_ts, order_id) AS rn
    FROM shop_orders WHERE order_id IN (
      SELECT order_id FROM order_lines
      WHERE is_full_size_companion AND is_qualified_product
        AND line_item_purchase_type IS NOT NULL AND line_item_purchase_type <> 'Free Gift'))
  WHERE rn = 1),
targets AS (SELECT order_id, 'winback' AS t FROM wb UNION ALL
            SELECT order_id, 'companion' AS t FROM fc),
r AS (SELECT order_id, customer_id, order_created_ts,
             lag(order_created_ts) OVER (PARTITION BY customer_id
                                         ORDER BY order_created_ts, order_id) AS pts
      FROM shop_orders),
cp AS (SELECT DISTINCT customer_id, person_id FROM identity_links
       WHERE customer_id IN (SELECT customer_id FROM shop_orders)),
tu AS (SELECT DISTINCT ON (touch_id) * FROM touches ORDER BY touch_id),
pairs AS (
  SELECT DISTINCT tg.order_id, tg.t, tu.touch_id, tu.event_occurred_ts,
         tu.unified_attribution_key, tu.marketing_channel
  FROM targets tg JOIN r USING (order_id)
  JOIN cp ON cp.customer_id = r.customer_id
  JOIN tu ON tu.person_id = cp.person_id
   AND (r.pts IS NULL OR tu.event_occurred_ts > r.pts) AND tu.event_occurred_ts <= r.order_created_ts)
SELECT tg.order_id, tg.t AS mta_order_type,
       string_agg(p.unified_attribution_key, ' > ' ORDER BY p.event_occurred_ts, p.touch_id)
         AS unified_attribution_key_touchpoints,
       string_agg(p.marketing_channel, ' > ' ORDER BY p.event_occurred_ts, p.touch_id)
         AS marketing_channel_touchpoints,
       CAST(count(p.touch_id) AS INTEGER) AS touchpoint_count
FROM targets tg LEFT JOIN pairs p ON p.order_id = tg.order_id AND p.t = tg.t
GROUP BY tg.order_id, tg.t
