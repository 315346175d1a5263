-- Size and count totals of the attribution extract.
WITH conv AS (
  SELECT p.mta_order_type,
         CASE WHEN p.unified_attribution_key_touchpoints IS NULL
                OR p.unified_attribution_key_touchpoints = '' THEN 'Missing from tracking'
              ELSE p.unified_attribution_key_touchpoints END AS k,
         p.marketing_channel_touchpoints AS c, o.order_created_date AS d,
         o.unified_region AS r, count(DISTINCT o.order_id) AS converted, 0 AS non_converted
  FROM shop_orders o JOIN order_touchpaths p USING (order_id)
  WHERE o.order_created_date >= DATE '2026-11-23' AND o.sales_channel = 'DTC'
    AND p.mta_order_type IN ('winback', 'companion')
  GROUP BY 1, 2, 3, 4, 5),
reg AS (SELECT DISTINCT j.person_id, o.unified_region AS region
        FROM web_journeys j JOIN shop_orders o ON o.order_id = j.order_id
        WHERE o.unified_region IS NOT NULL),
nonc AS (
  SELECT 'winback' AS mta_order_type,
         CASE WHEN p.unified_attribution_key_touchpoints IS NULL
                OR p.unified_attribution_key_touchpoints = '' THEN 'Missing from tracking'
              ELSE p.unified_attribution_key_touchpoints END AS k,
         p.marketing_channel_touchpoints AS c, p.last_touch_date AS d, reg.region AS r,
         0 AS converted, count(DISTINCT p.person_id) AS non_converted
  FROM open_touchpaths p JOIN reg USING (person_id)
  WHERE p.last_touch_date >= DATE '2026-11-23'
  GROUP BY 1, 2, 3, 4, 5),
comb AS (
  SELECT mta_order_type, k, c, d, r, sum(converted) AS converted,
         sum(non_converted) AS non_converted
  FROM (SELECT * FROM conv UNION ALL SELECT * FROM nonc)
  GROUP BY mta_order_type, k, c, d, r)
SELECT count(*) AS extract_rows, coalesce(sum(converted), 0) AS converted,
       coalesce(sum(non_converted), 0) AS non_converted
FROM comb
