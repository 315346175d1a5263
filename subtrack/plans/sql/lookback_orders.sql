-- Orders of the rolling 35-day window before run date 2026-12-28.
SELECT * FROM shop_orders WHERE order_created_date >= DATE '2026-12-28' - INTERVAL 35 DAY
