-- Touch paths of web ids after the latest order of any linked customer.
WITH cp AS (SELECT DISTINCT customer_id, person_id FROM identity_links
            WHERE customer_id IN (SELECT customer_id FROM shop_orders)),
lst AS (SELECT cp.person_id, max(o.order_created_ts) AS lt
        FROM cp JOIN shop_orders o USING (customer_id) GROUP BY cp.person_id),
tu AS (SELECT DISTINCT ON (touch_id) * FROM touches ORDER BY touch_id),
op AS (SELECT tu.* FROM tu LEFT JOIN lst USING (person_id)
       WHERE lst.lt IS NULL OR tu.event_occurred_ts > lst.lt)
SELECT person_id,
       arg_max(event_occurred_date, (event_occurred_ts, touch_id)) AS last_touch_date,
       string_agg(unified_attribution_key, ' > ' ORDER BY event_occurred_ts, touch_id)
         AS unified_attribution_key_touchpoints,
       string_agg(marketing_channel, ' > ' ORDER BY event_occurred_ts, touch_id)
         AS marketing_channel_touchpoints,
       CAST(count(*) AS INTEGER) AS touchpoint_count
FROM op GROUP BY person_id
