-- Distinct converting DTC winback and companion orders per day, region, type and path.
SELECT p.mta_order_type,
       CASE WHEN p.unified_attribution_key_touchpoints IS NULL
              OR p.unified_attribution_key_touchpoints = '' THEN 'Missing from tracking'
            ELSE p.unified_attribution_key_touchpoints END AS unified_attribution_key_touchpoints,
       p.marketing_channel_touchpoints, o.order_created_date AS order_date,
       o.unified_region AS region, count(DISTINCT o.order_id) AS converted
FROM shop_orders o JOIN order_touchpaths p USING (order_id)
WHERE o.order_created_date >= DATE '2026-11-23' AND o.sales_channel = 'DTC'
  AND p.mta_order_type IN ('winback', 'companion')
GROUP BY ALL
