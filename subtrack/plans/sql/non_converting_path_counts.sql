-- Distinct non-converted web ids per last-touch day, region and path, typed winback.
WITH r AS (SELECT DISTINCT j.person_id, o.unified_region AS region
           FROM web_journeys j JOIN shop_orders o ON o.order_id = j.order_id
           WHERE o.unified_region IS NOT NULL)
SELECT 'winback' AS mta_order_type,
       CASE WHEN p.unified_attribution_key_touchpoints IS NULL
              OR p.unified_attribution_key_touchpoints = '' THEN 'Missing from tracking'
            ELSE p.unified_attribution_key_touchpoints END AS unified_attribution_key_touchpoints,
       p.marketing_channel_touchpoints, p.last_touch_date AS order_date, r.region,
       count(DISTINCT p.person_id) AS non_converted
FROM open_touchpaths p JOIN r USING (person_id)
WHERE p.last_touch_date >= DATE '2026-11-23'
GROUP BY ALL
