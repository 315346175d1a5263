-- First-order transition weights and probabilities per slice.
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
  GROUP BY mta_order_type, k, c, d, r),
clean AS (
  SELECT *, CASE WHEN k IN ('None', '') THEN 'Missing from tracking' ELSE k END AS p
  FROM comb),
flag AS (
  SELECT *, CAST(contains(p, 'Missing from') AS INTEGER) AS mfr,
         CAST(list_sort(list_distinct(string_split(p, ' > '))) = ['Direct'] AS INTEGER)
           AS direct_only
  FROM clean),
cut AS (
  SELECT *, CASE WHEN direct_only = 1 THEN p
                 ELSE regexp_replace(p, '( > Direct)+$', '') END AS cleaned
  FROM flag),
model AS (
  SELECT d AS order_date, r AS region, mta_order_type,
         cleaned AS unified_attribution_key_touchpoints,
         replace(cleaned, 'Direct > ', '') AS model_path,
         sum(converted) AS converted, sum(non_converted) AS non_converted
  FROM cut WHERE mfr = 0 AND direct_only = 0
  GROUP BY 1, 2, 3, 4, 5),
st AS (
  SELECT order_date, region, mta_order_type, converted, non_converted,
         list_transform(string_split(model_path, ' > '), lambda x: trim(x)) AS s
  FROM model),
pos AS (
  SELECT order_date, region, mta_order_type, converted, non_converted, s, len(s) AS n,
         unnest(range(1, len(s) + 1)) AS i
  FROM st),
edges AS (
  SELECT order_date, region, mta_order_type,
         CASE WHEN i = 1 THEN 'start' ELSE s[i - 1] END AS from_state, s[i] AS to_state,
         converted + non_converted AS w
  FROM pos
  UNION ALL
  SELECT order_date, region, mta_order_type, s[len(s)], '(conversion)', converted FROM st
  UNION ALL
  SELECT order_date, region, mta_order_type, s[len(s)], '(null)', non_converted FROM st),
agg AS (
  SELECT order_date, region, mta_order_type, from_state, to_state, sum(w) AS weight
  FROM edges GROUP BY 1, 2, 3, 4, 5 HAVING sum(w) > 0)
SELECT *, weight / sum(weight) OVER (PARTITION BY order_date, region, mta_order_type, from_state)
         AS probability
FROM agg
