-- Monthly churn rate and net change per region.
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
mm AS (
  SELECT month, region, count_if(is_opening) AS opening, count_if(is_new) AS "new",
         count_if(is_returning) AS "returning", count_if(is_churned) AS churned,
         count_if(is_active) AS active
  FROM im GROUP BY month, region)
SELECT month, region, CASE WHEN opening = 0 THEN NULL ELSE churned / opening END AS churn_rate,
       "new" + "returning" - churned AS net_change FROM mm
