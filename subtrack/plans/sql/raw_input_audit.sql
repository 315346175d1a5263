-- Rows, repeated rows, repeated first-column values and NULL first keys per raw table.
SELECT 'customer_accounts' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_accounts)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM customer_accounts) AS repeated_first_keys,
       count_if(customer_id IS NULL) AS null_first_keys
FROM customer_accounts
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM shop_orders) AS repeated_first_keys,
       count_if(order_id IS NULL) AS null_first_keys
FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM order_lines) AS repeated_first_keys,
       count_if(order_id IS NULL) AS null_first_keys
FROM order_lines
UNION ALL
SELECT 'subscription_actions' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscription_actions)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT action_id) + max(CASE WHEN action_id IS NULL THEN 1 ELSE 0 END) FROM subscription_actions) AS repeated_first_keys,
       count_if(action_id IS NULL) AS null_first_keys
FROM subscription_actions
UNION ALL
SELECT 'identity_links' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM identity_links)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM identity_links) AS repeated_first_keys,
       count_if(customer_id IS NULL) AS null_first_keys
FROM identity_links
UNION ALL
SELECT 'touches' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM touches)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT touch_id) + max(CASE WHEN touch_id IS NULL THEN 1 ELSE 0 END) FROM touches) AS repeated_first_keys,
       count_if(touch_id IS NULL) AS null_first_keys
FROM touches
UNION ALL
SELECT 'attribution_sources' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM attribution_sources)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT attribution_source_sk) + max(CASE WHEN attribution_source_sk IS NULL THEN 1 ELSE 0 END) FROM attribution_sources) AS repeated_first_keys,
       count_if(attribution_source_sk IS NULL) AS null_first_keys
FROM attribution_sources
UNION ALL
SELECT 'web_journeys' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_journeys)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT journey_id) + max(CASE WHEN journey_id IS NULL THEN 1 ELSE 0 END) FROM web_journeys) AS repeated_first_keys,
       count_if(journey_id IS NULL) AS null_first_keys
FROM web_journeys
UNION ALL
SELECT 'order_touchpaths' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_touchpaths)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM order_touchpaths) AS repeated_first_keys,
       count_if(order_id IS NULL) AS null_first_keys
FROM order_touchpaths
UNION ALL
SELECT 'open_touchpaths' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM open_touchpaths)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT person_id) + max(CASE WHEN person_id IS NULL THEN 1 ELSE 0 END) FROM open_touchpaths) AS repeated_first_keys,
       count_if(person_id IS NULL) AS null_first_keys
FROM open_touchpaths
UNION ALL
SELECT 'status_history' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM status_history)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM status_history) AS repeated_first_keys,
       count_if(customer_id IS NULL) AS null_first_keys
FROM status_history
UNION ALL
SELECT 'published_attribution' AS table_name, count(*) AS "rows",
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM published_attribution)) AS repeated_rows,
       count(*) - (SELECT count(DISTINCT order_date) + max(CASE WHEN order_date IS NULL THEN 1 ELSE 0 END) FROM published_attribution) AS repeated_first_keys,
       count_if(order_date IS NULL) AS null_first_keys
FROM published_attribution
