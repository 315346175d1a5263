-- Web ids of customers who have placed an order.
SELECT DISTINCT customer_id, person_id FROM identity_links
WHERE customer_id IN (SELECT customer_id FROM shop_orders)
