-- Each customer's orders numbered in time (ties by order id) with the previous order.
SELECT customer_id, order_id, order_created_ts,
       CAST(row_number() OVER w AS INTEGER) AS order_rank,
       lag(order_id) OVER w AS prior_order_id,
       lag(order_created_ts) OVER w AS prior_order_created_ts
FROM shop_orders
WINDOW w AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)
