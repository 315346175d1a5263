-- Customers by the month of their first ACTIVE day, and how many are active across each month's end.
WITH windows AS (
    SELECT customer_id, start_date AS a, coalesce(greatest(start_date, end_date), DATE '9999-12-31') AS b,
           end_date IS NULL AS is_open
    FROM status_history WHERE status = 'ACTIVE'
), spans AS (
    SELECT customer_id, a, CASE WHEN is_open THEN DATE '9999-12-31' ELSE b END AS b FROM windows
), firsts AS (
    SELECT s.customer_id, c.unified_region AS region, date_trunc('month', min(a))::DATE AS cohort_month
    FROM spans s LEFT JOIN customer_accounts c USING (customer_id) GROUP BY ALL
), months AS (
    SELECT m::DATE AS month, (m + INTERVAL 1 MONTH)::DATE AS next
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)
), open_then AS (
    -- Across a month's end: some window began before the next month, and the stretch reaches it.
    SELECT DISTINCT customer_id, month FROM spans, months WHERE a < next AND b >= next
)
SELECT f.cohort_month, f.region, m.month,
       date_diff('month', f.cohort_month, m.month)::INT AS months_since_start,
       count(*) AS cohort_size, count(o.customer_id) AS active,
       count(o.customer_id) / count(*)::DOUBLE AS retention_rate
FROM firsts f JOIN months m ON m.month >= f.cohort_month
LEFT JOIN open_then o ON o.customer_id = f.customer_id AND o.month = m.month
GROUP BY ALL
