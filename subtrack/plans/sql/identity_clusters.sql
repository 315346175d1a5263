-- Customers and web ids joined by chains of links, with the smallest customer id of each cluster.
WITH RECURSIVE e AS (SELECT DISTINCT customer_id, person_id FROM identity_links),
reach(customer_id, root) AS (
  SELECT customer_id, customer_id FROM e
  UNION
  SELECT b.customer_id, reach.root
  FROM reach JOIN e a ON a.customer_id = reach.customer_id JOIN e b ON b.person_id = a.person_id
  WHERE reach.root < b.customer_id),
c AS (SELECT customer_id, min(root) AS cluster_id FROM reach GROUP BY 1),
m AS (SELECT 'customer' AS member_type, customer_id AS member_id, cluster_id FROM c
      UNION ALL
      SELECT DISTINCT 'web_id', e.person_id, c.cluster_id FROM e JOIN c USING (customer_id))
SELECT *, count_if(member_type = 'customer') OVER (PARTITION BY cluster_id) AS customers,
       count_if(member_type = 'web_id') OVER (PARTITION BY cluster_id) AS web_ids
FROM m
