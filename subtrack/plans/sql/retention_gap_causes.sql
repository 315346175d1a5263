-- Starts and ends found by testing the day itself and the day before against all windows.
WITH customers AS (
    SELECT customer_id, unified_region AS region FROM customer_accounts WHERE unified_region IS NOT NULL
), windows AS (
    SELECT DISTINCT customer_id, subscription_id, start_date AS a,
           CASE WHEN end_date IS NULL THEN DATE '9999-12-31' ELSE greatest(start_date, end_date) END AS b
    FROM status_history WHERE status = 'ACTIVE'
), subscription_events AS (
    SELECT DISTINCT customer_id, subscription_id, a AS day, 1 AS acquired, 0 AS churned FROM windows w
    WHERE a < b AND NOT EXISTS (FROM windows v WHERE v.customer_id = w.customer_id
        AND v.subscription_id = w.subscription_id AND v.a < w.a AND v.b >= w.a)
    UNION ALL
    SELECT DISTINCT customer_id, subscription_id, b, 0, 1 FROM windows w
    WHERE a < b AND NOT EXISTS (FROM windows v WHERE v.customer_id = w.customer_id
        AND v.subscription_id = w.subscription_id AND v.a <= w.b AND v.b > w.b)
), island_starts AS (
    SELECT customer_id, a AS day, max(b) = a AS flicker FROM windows w
    WHERE NOT EXISTS (FROM windows v WHERE v.customer_id = w.customer_id AND v.a < w.a AND v.b >= w.a)
    GROUP BY customer_id, a
), island_ends AS (
    SELECT DISTINCT customer_id, b AS day FROM windows w
    WHERE NOT EXISTS (FROM windows v WHERE v.customer_id = w.customer_id AND v.a <= w.b AND v.b > w.b)
), days AS (
    SELECT customer_id, day, sum(s)::BIGINT AS s, sum(e)::BIGINT AS e, sum(f)::BIGINT AS f,
           sum(acquired)::BIGINT AS acquired, sum(churned)::BIGINT AS churned
    FROM (SELECT customer_id, day, 1 AS s, 0 AS e, flicker::INT AS f, 0 AS acquired, 0 AS churned FROM island_starts
          UNION ALL SELECT customer_id, day, 0, 1, 0, 0, 0 FROM island_ends
          UNION ALL SELECT customer_id, day, 0, 0, 0, acquired, churned FROM subscription_events)
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2026-12-27' GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS month, region, sum(s)::BIGINT AS island_starts, sum(e)::BIGINT AS island_ends,
       sum(f)::BIGINT AS flickers, sum(acquired)::BIGINT AS subscription_acquired,
       sum(churned)::BIGINT AS subscription_churned, sum(least(acquired, churned))::BIGINT AS swaps,
       (sum(acquired) - sum(least(acquired, churned)) - sum(s) + sum(f))::BIGINT AS added_subscriptions,
       (sum(churned) - sum(least(acquired, churned)) - sum(e) + sum(f))::BIGINT AS dropped_subscriptions
FROM days JOIN customers USING (customer_id) GROUP BY ALL
