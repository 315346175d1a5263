-- Island-grain monthly metrics against subscription-grain monthly flows, with gaps.
WITH im AS (
WITH w AS (SELECT DISTINCT customer_id, start_date, end_date FROM status_history
           WHERE status = 'ACTIVE'),
e AS (SELECT customer_id, start_date,
             CASE WHEN end_date IS NULL THEN DATE '9999-12-31'
                  WHEN end_date < start_date THEN start_date ELSE end_date END AS e
      FROM w),
m AS (SELECT *, max(e) OVER (PARTITION BY customer_id ORDER BY start_date, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM e),
n AS (SELECT *, sum(CASE WHEN pm IS NULL OR start_date > pm THEN 1 ELSE 0 END) OVER (
             PARTITION BY customer_id ORDER BY start_date, e ROWS UNBOUNDED PRECEDING) AS k
      FROM m),
isl AS (SELECT customer_id, CAST(k AS INTEGER) AS island_number, min(start_date) AS s,
               CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS en
        FROM n GROUP BY customer_id, k),
b AS (SELECT *, CAST(date_trunc('month', s) AS DATE) AS sm,
             least(coalesce(CAST(date_trunc('month', en) AS DATE), DATE '2026-12-01'),
                   DATE '2026-12-01') AS lm
      FROM isl),
mo AS (SELECT b.*, CAST(g.month AS DATE) AS month
       FROM b, LATERAL (SELECT unnest(generate_series(CAST(b.sm AS TIMESTAMP),
                                                      CAST(b.lm AS TIMESTAMP),
                                                      INTERVAL 1 MONTH)) AS month) g
       WHERE b.sm <= b.lm),
f AS (SELECT mo.*, CAST(mo.month + INTERVAL 1 MONTH AS DATE) AS nm,
             (s < month AND (en IS NULL OR month <= en)) AS op
      FROM mo)
SELECT f.customer_id, island_number, month, a.unified_region AS region,
       s AS island_start, en AS island_end,
       sm = month AND island_number = 1 AS is_new,
       sm = month AND island_number > 1 AS is_returning,
       coalesce(CAST(date_trunc('month', en) AS DATE) = month, false) AS is_churned,
       op AS is_opening,
       s < nm AND (en IS NULL OR nm <= en) AS is_active,
       CASE WHEN op THEN CAST(month - s AS INTEGER) END AS tenure_days,
       CAST(CASE WHEN sm = month THEN 0
                 WHEN month - s <= 60 THEN 1 WHEN month - s <= 121 THEN 2
                 WHEN month - s <= 212 THEN 3 WHEN month - s <= 364 THEN 4
                 WHEN month - s <= 729 THEN 5 ELSE 6 END AS INTEGER) AS tenure_band
FROM f LEFT JOIN customer_accounts a ON a.customer_id = f.customer_id

),
island_monthly AS (
SELECT month, region, count_if(is_opening) AS opening, count_if(is_new) AS new,
       count_if(is_returning) AS returning, count_if(is_churned) AS churned,
       count_if(is_active) AS active,
       CASE WHEN count_if(is_opening) = 0 THEN NULL
            ELSE count_if(is_churned) / count_if(is_opening) END AS churn_rate,
       count_if(is_new) + count_if(is_returning) - count_if(is_churned) AS net_change
FROM im GROUP BY month, region
),
w AS (SELECT DISTINCT subscription_id, start_date, end_date
           FROM status_history WHERE status = 'ACTIVE'),
e AS (SELECT subscription_id, start_date,
             CASE WHEN end_date IS NULL THEN DATE '9999-12-31'
                  WHEN end_date < start_date THEN start_date ELSE end_date END AS e
      FROM w),
m AS (SELECT *, max(e) OVER (PARTITION BY subscription_id ORDER BY start_date, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM e),
n AS (SELECT *, sum(CASE WHEN pm IS NULL OR start_date > pm THEN 1 ELSE 0 END) OVER (
             PARTITION BY subscription_id ORDER BY start_date, e
             ROWS UNBOUNDED PRECEDING) AS k FROM m),
isl AS (SELECT subscription_id, min(start_date) AS s, max(e) AS en
        FROM n GROUP BY subscription_id, k),
sr AS (SELECT DISTINCT h.subscription_id, a.unified_region AS region
       FROM status_history h JOIN customer_accounts a USING (customer_id)
       WHERE a.unified_region IS NOT NULL),
reg AS (SELECT i.*, sr.region FROM isl i JOIN sr USING (subscription_id)),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-12-31', TIMESTAMP '2026-12-27',
                                            INTERVAL 1 DAY)) AS DATE) AS day),
act AS (SELECT DISTINCT r.region, r.subscription_id, d.day
        FROM reg r JOIN days d ON r.s <= d.day AND d.day < r.en),
regions AS (SELECT DISTINCT region FROM sr),
daily AS (
  SELECT g.region, d.day,
         (SELECT count(*) FROM act x WHERE x.region = g.region AND x.day = d.day
            AND NOT EXISTS (SELECT 1 FROM act y WHERE y.region = x.region
              AND y.subscription_id = x.subscription_id
              AND y.day = d.day - 1)) AS acquired,
         (SELECT count(*) FROM act x WHERE x.region = g.region AND x.day = d.day - 1
            AND NOT EXISTS (SELECT 1 FROM act y WHERE y.region = x.region
              AND y.subscription_id = x.subscription_id
              AND y.day = d.day)) AS churned,
         (SELECT count(*) FROM act x WHERE x.region = g.region AND x.day = d.day) AS active
  FROM regions g, days d WHERE d.day >= DATE '2024-01-01'),
per AS (
  SELECT 'week' AS grain, CAST(date_trunc('week', day) AS DATE) AS period_start, * FROM daily
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', day) AS DATE), * FROM daily),
agg AS (
  SELECT grain, period_start, region, sum(acquired) AS acquired, sum(churned) AS churned,
         sum(acquired) - sum(churned) AS net, arg_max(active, day) AS active
  FROM per GROUP BY grain, period_start, region),
sub_monthly AS (SELECT * FROM agg WHERE grain = 'month'),
a AS (SELECT month, region, "new" + "returning" AS island_starts, churned AS island_churned,
             active AS island_active
      FROM island_monthly WHERE month BETWEEN DATE '2024-01-01' AND DATE '2026-12-01'),
b AS (SELECT period_start AS month, region, acquired, churned, active FROM sub_monthly
      WHERE period_start BETWEEN DATE '2024-01-01' AND DATE '2026-12-01'),
j AS (SELECT coalesce(a.month, b.month) AS month,
             CASE WHEN a.month IS NOT NULL THEN a.region ELSE b.region END AS region,
             a.island_starts, b.acquired AS subscription_acquired,
             a.island_churned, b.churned AS subscription_churned,
             a.island_active, b.active AS subscription_active
      FROM a FULL JOIN b ON a.month = b.month AND a.region IS NOT DISTINCT FROM b.region)
SELECT month, region,
       island_starts, subscription_acquired, subscription_acquired - island_starts AS starts_gap,
       CASE WHEN island_starts <> 0 THEN (subscription_acquired - island_starts) / island_starts * 100 END AS starts_gap_pct,
       island_churned, subscription_churned, subscription_churned - island_churned AS churned_gap,
       CASE WHEN island_churned <> 0 THEN (subscription_churned - island_churned) / island_churned * 100 END AS churned_gap_pct,
       island_active, subscription_active, subscription_active - island_active AS active_gap,
       CASE WHEN island_active <> 0 THEN (subscription_active - island_active) / island_active * 100 END AS active_gap_pct
FROM j
