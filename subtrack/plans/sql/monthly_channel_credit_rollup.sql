-- Published daily credit summed per month, region, order type and channel.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, mta_order_type,
       unified_attribution_key, sum(markov_conversions) AS markov_conversions,
       sum(first_touch_conversions) AS first_touch_conversions,
       sum(last_touch_conversions) AS last_touch_conversions,
       sum(linear_touch_conversions) AS linear_touch_conversions
FROM published_attribution GROUP BY ALL
