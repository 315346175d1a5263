-- Slices of all quarters that cannot be modelled, with the reason and their conversions.
WITH conv AS (
  SELECT p.mta_order_type,
         CASE WHEN p.unified_attribution_key_touchpoints IS NULL
                OR p.unified_attribution_key_touchpoints = '' THEN 'Missing from tracking'
              ELSE p.unified_attribution_key_touchpoints END AS k,
         p.marketing_channel_touchpoints AS c, o.order_created_date AS d,
         o.unified_region AS r, count(DISTINCT o.order_id) AS converted, 0 AS non_converted
  FROM shop_orders o JOIN order_touchpaths p USING (order_id)
  WHERE o.order_created_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' AND o.sales_channel = 'DTC'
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
  WHERE p.last_touch_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'
  GROUP BY 1, 2, 3, 4, 5),
comb AS (
  SELECT mta_order_type, k, c, d, r, sum(converted) AS converted,
         sum(non_converted) AS non_converted
  FROM (SELECT * FROM conv UNION ALL SELECT * FROM nonc)
  GROUP BY mta_order_type, k, c, d, r),
clean AS (
  SELECT *, CASE WHEN k IN ('None', '') THEN 'Missing from tracking' ELSE k END AS p
  FROM comb),
flag AS (
  SELECT *, CAST(contains(p, 'Missing from') AS INTEGER) AS mfr,
         CAST(list_sort(list_distinct(string_split(p, ' > '))) = ['Direct'] AS INTEGER)
           AS direct_only
  FROM clean),
s AS (
  SELECT d AS order_date, r AS region, mta_order_type, sum(converted) AS converted,
         count_if(mfr = 0 AND direct_only = 0) AS paths,
         coalesce(sum(converted) FILTER (mfr = 0 AND direct_only = 0), 0) AS modelled
  FROM flag GROUP BY ALL)
SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS start_date,
       CAST(date_trunc('quarter', order_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS end_date,
       order_date, region, mta_order_type,
       CASE WHEN region IS NULL THEN 'null_region' WHEN paths = 0 THEN 'no_modelable_paths'
            ELSE 'no_conversions' END AS reason, CAST(converted AS BIGINT) AS converted
FROM s WHERE region IS NULL OR modelled = 0
