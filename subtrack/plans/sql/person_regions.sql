-- Regions of web ids from the orders their journeys ended in.
SELECT DISTINCT j.person_id, o.customer_id, o.unified_region AS region
FROM web_journeys j LEFT JOIN shop_orders o ON o.order_id = j.order_id
WHERE j.order_id IS NOT NULL
