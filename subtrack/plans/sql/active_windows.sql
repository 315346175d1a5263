-- Distinct ACTIVE windows per customer.
SELECT DISTINCT customer_id, start_date, end_date FROM status_history WHERE status = 'ACTIVE'
