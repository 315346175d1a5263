-- Repeated ACTIVE windows, island count and flicker share.
WITH isl AS (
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
      FROM m)
SELECT customer_id, CAST(k AS INTEGER) AS island_number, min(start_date) AS island_start,
       CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS island_end,
       min(start_date) = max(e) AS is_flicker
FROM n GROUP BY customer_id, k

)
SELECT (SELECT count(*) FROM status_history WHERE status = 'ACTIVE') AS active_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_id, start_date, end_date FROM status_history
                              WHERE status = 'ACTIVE')) AS distinct_windows,
       (SELECT count(*) FROM status_history WHERE status = 'ACTIVE')
         - (SELECT count(*) FROM (SELECT DISTINCT customer_id, start_date, end_date FROM status_history
                                  WHERE status = 'ACTIVE')) AS repeated_windows,
       (SELECT count(*) FROM isl) AS islands,
       (SELECT count_if(is_flicker) FROM isl) AS flicker_islands,
       CASE WHEN (SELECT count(*) FROM isl) = 0 THEN NULL
            ELSE (SELECT count_if(is_flicker) FROM isl) / (SELECT count(*) FROM isl) END AS flicker_share
