-- Day-by-day subscription activity per region, compared with the day before.
WITH w AS (SELECT DISTINCT subscription_id, start_date, end_date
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
  FROM regions g, days d WHERE d.day >= DATE '2024-01-01')
SELECT day, region, acquired, churned, acquired - churned AS net, active FROM daily
