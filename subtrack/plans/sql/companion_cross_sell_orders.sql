-- Companion cross sell flags of every ranked order in both modes.
WITH fam AS (
  SELECT DISTINCT product_variant_id,
         coalesce(is_full_size_core, false) AND (flavor IS NULL OR flavor = 'Original') AS b,
         coalesce(is_full_size_core AND flavor IN ('Citrus', 'Tropical', 'Berry'), false) AS p,
         coalesce(is_full_size_companion, false) AS c
  FROM order_lines
  WHERE is_qualified_product AND line_item_purchase_type IS NOT NULL
    AND line_item_purchase_type <> 'Free Gift'),
bk AS (
  SELECT l.order_id,
         coalesce(bool_or(l.line_item_purchase_type = 'OTP' AND f.b), false) AS bo,
         coalesce(bool_or(l.line_item_purchase_type = 'Subscription' AND f.b), false) AS bs,
         coalesce(bool_or(l.line_item_purchase_type = 'OTP' AND f.p), false) AS po,
         coalesce(bool_or(l.line_item_purchase_type = 'Subscription' AND f.p), false) AS ps,
         coalesce(bool_or(l.line_item_purchase_type = 'OTP' AND f.c), false) AS co,
         coalesce(bool_or(l.line_item_purchase_type = 'Subscription' AND f.c), false) AS cs
  FROM order_lines l LEFT JOIN fam f USING (product_variant_id)
  WHERE l.is_qualified_product GROUP BY l.order_id),
r AS (
  SELECT customer_id, order_id, order_created_ts,
         CAST(row_number() OVER w AS INTEGER) AS order_rank,
         lag(order_id) OVER w AS prior_order_id,
         lag(order_created_ts) OVER w AS prior_order_created_ts
  FROM shop_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_created_ts, order_id)),
fl AS (
  SELECT r.*,
         coalesce(cur.po AND NOT pr.po AND pr.bo, false) AS upsell_otp,
         coalesce(cur.ps AND NOT pr.ps AND pr.bs, false) AS upsell_sub,
         coalesce(cur.bo AND NOT pr.bo AND pr.po, false) AS downgrade_otp,
         coalesce(cur.bs AND NOT pr.bs AND pr.ps, false) AS downgrade_sub,
         coalesce((cur.bo OR cur.po) AND NOT (pr.bo OR pr.po) AND pr.co, false) AS core_cross_sell_otp,
         coalesce((cur.bs OR cur.ps) AND NOT (pr.bs OR pr.ps) AND pr.cs, false) AS core_cross_sell_sub,
         coalesce(cur.co AND NOT pr.co AND (pr.bo OR pr.po), false) AS companion_cross_sell_otp,
         coalesce(cur.cs AND NOT pr.cs AND (pr.bs OR pr.ps), false) AS companion_cross_sell_sub
  FROM r LEFT JOIN bk cur ON cur.order_id = r.order_id
  LEFT JOIN bk pr ON pr.order_id = r.prior_order_id
  ),
a AS (SELECT DISTINCT * FROM subscription_actions WHERE action_created_ts IS NOT NULL),
nx AS (
  SELECT a.action_id, r.* FROM a JOIN r ON r.customer_id = a.customer_id
    AND r.order_created_ts >= a.action_created_ts
  QUALIFY row_number() OVER (PARTITION BY a.action_id ORDER BY r.order_created_ts, r.order_id) = 1),
lt AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_rank DESC) = 1),
asg AS (
  SELECT a.action_id, a.customer_id, a.product_variant_id, a.action, a.order_type,
         a.action_created_ts,
         CASE WHEN nx.order_id IS NULL THEN -a.subscription_id ELSE nx.order_id END AS oid,
         nx.order_id IS NULL AS pend,
         CASE WHEN nx.order_id IS NULL THEN lt.order_id ELSE nx.prior_order_id END AS prior_order_id,
         CASE WHEN nx.order_id IS NULL THEN lt.order_created_ts ELSE nx.prior_order_created_ts END
           AS prior_order_created_ts
  FROM a LEFT JOIN nx ON nx.action_id = a.action_id LEFT JOIN lt ON lt.customer_id = a.customer_id),
lab AS (
  SELECT asg.*, CASE WHEN f.b THEN asg.action END AS ba, CASE WHEN f.p THEN asg.action END AS pa,
         CASE WHEN f.c THEN asg.action END AS ca
  FROM asg LEFT JOIN fam f USING (product_variant_id)),
pa AS (
  SELECT fl.*, lab.order_type AS ot, lab.ba, lab.pa, lab.ca,
         coalesce(lab.action_created_ts, fl.order_created_ts) AS rts
  FROM fl JOIN lab ON lab.oid = fl.order_id AND NOT lab.pend),
placed AS (
  SELECT customer_id, order_id AS order_id_adjusted, false AS is_order_pending, order_created_ts,
         prior_order_id, prior_order_created_ts,
         upsell_otp, upsell_sub, downgrade_otp, downgrade_sub, core_cross_sell_otp,
         core_cross_sell_sub, companion_cross_sell_otp, companion_cross_sell_sub,
         max(CASE WHEN upsell_otp AND (pa IS NULL OR pa = 'added') AND (ot IS NULL OR ot = 'OTP') THEN rts END) AS upsell_otp_ts,
         max(CASE WHEN upsell_sub AND (pa IS NULL OR pa = 'added') AND (ot IS NULL OR ot = 'Sub') THEN rts END) AS upsell_sub_ts,
         max(CASE WHEN downgrade_otp AND (ba IS NULL OR ba = 'added') AND (ot IS NULL OR ot = 'OTP') THEN rts END) AS downgrade_otp_ts,
         max(CASE WHEN downgrade_sub AND (ba IS NULL OR ba = 'added') AND (ot IS NULL OR ot = 'Sub') THEN rts END) AS downgrade_sub_ts,
         max(CASE WHEN core_cross_sell_otp AND (ba IS NULL OR ba = 'added' OR pa IS NULL OR pa = 'added') AND (ot IS NULL OR ot = 'OTP') THEN rts END) AS core_cross_sell_otp_ts,
         max(CASE WHEN core_cross_sell_sub AND (ba IS NULL OR ba = 'added' OR pa IS NULL OR pa = 'added') AND (ot IS NULL OR ot = 'Sub') THEN rts END) AS core_cross_sell_sub_ts,
         max(CASE WHEN companion_cross_sell_otp AND (ca IS NULL OR ca = 'added') AND (ot IS NULL OR ot = 'OTP') THEN rts END) AS companion_cross_sell_otp_ts,
         max(CASE WHEN companion_cross_sell_sub AND (ca IS NULL OR ca = 'added') AND (ot IS NULL OR ot = 'Sub') THEN rts END) AS companion_cross_sell_sub_ts
  FROM pa GROUP BY ALL),
pf AS (
  SELECT DISTINCT lab.customer_id, lab.oid AS order_id_adjusted, lab.action_created_ts,
         lab.order_type, lab.ba, lab.pa, lab.ca, lab.prior_order_id, lab.prior_order_created_ts,
         coalesce(lab.pa = 'added' AND NOT pb.po AND pb.bo AND lab.order_type = 'OTP', false) AS upsell_otp,
         coalesce(lab.pa = 'added' AND NOT pb.ps AND pb.bs AND lab.order_type = 'Sub', false) AS upsell_sub,
         coalesce(lab.ba = 'added' AND NOT pb.bo AND pb.po AND lab.order_type = 'OTP', false) AS downgrade_otp,
         coalesce(lab.ba = 'added' AND NOT pb.bs AND pb.ps AND lab.order_type = 'Sub', false) AS downgrade_sub,
         coalesce((coalesce(lab.ba = 'added', false) OR coalesce(lab.pa = 'added', false)) AND NOT pb.bo AND NOT pb.po AND pb.co AND lab.order_type = 'OTP', false) AS core_cross_sell_otp,
         coalesce((coalesce(lab.ba = 'added', false) OR coalesce(lab.pa = 'added', false)) AND NOT pb.bs AND NOT pb.ps AND pb.cs AND lab.order_type = 'Sub', false) AS core_cross_sell_sub,
         coalesce(lab.ca = 'added' AND NOT pb.co AND (pb.bo OR pb.po) AND lab.order_type = 'OTP', false) AS companion_cross_sell_otp,
         coalesce(lab.ca = 'added' AND NOT pb.cs AND (pb.bs OR pb.ps) AND lab.order_type = 'Sub', false) AS companion_cross_sell_sub
  FROM lab LEFT JOIN bk pb ON pb.order_id = lab.prior_order_id
  WHERE lab.pend),
pending AS (
  SELECT customer_id, order_id_adjusted, true AS is_order_pending,
         CAST(NULL AS TIMESTAMP) AS order_created_ts, prior_order_id, prior_order_created_ts,
         bool_or(upsell_otp) AS upsell_otp, bool_or(upsell_sub) AS upsell_sub,
         bool_or(downgrade_otp) AS downgrade_otp, bool_or(downgrade_sub) AS downgrade_sub,
         bool_or(core_cross_sell_otp) AS core_cross_sell_otp,
         bool_or(core_cross_sell_sub) AS core_cross_sell_sub,
         bool_or(companion_cross_sell_otp) AS companion_cross_sell_otp,
         bool_or(companion_cross_sell_sub) AS companion_cross_sell_sub,
         max(CASE WHEN upsell_otp THEN action_created_ts END) AS upsell_otp_ts,
         max(CASE WHEN upsell_sub THEN action_created_ts END) AS upsell_sub_ts,
         max(CASE WHEN downgrade_otp THEN action_created_ts END) AS downgrade_otp_ts,
         max(CASE WHEN downgrade_sub THEN action_created_ts END) AS downgrade_sub_ts,
         max(CASE WHEN core_cross_sell_otp THEN action_created_ts END) AS core_cross_sell_otp_ts,
         max(CASE WHEN core_cross_sell_sub THEN action_created_ts END) AS core_cross_sell_sub_ts,
         max(CASE WHEN companion_cross_sell_otp THEN action_created_ts END) AS companion_cross_sell_otp_ts,
         max(CASE WHEN companion_cross_sell_sub THEN action_created_ts END) AS companion_cross_sell_sub_ts
  FROM pf GROUP BY customer_id, order_id_adjusted, prior_order_id, prior_order_created_ts),
u AS (SELECT * FROM placed UNION ALL SELECT * FROM pending),
ot AS (
  SELECT customer_id, order_id_adjusted, is_order_pending, order_created_ts, prior_order_id,
         prior_order_created_ts,
         bool_or(upsell_otp) AS upsell_otp, bool_or(upsell_sub) AS upsell_sub,
         bool_or(downgrade_otp) AS downgrade_otp, bool_or(downgrade_sub) AS downgrade_sub,
         bool_or(core_cross_sell_otp) AS core_cross_sell_otp,
         bool_or(core_cross_sell_sub) AS core_cross_sell_sub,
         bool_or(companion_cross_sell_otp) AS companion_cross_sell_otp,
         bool_or(companion_cross_sell_sub) AS companion_cross_sell_sub,
         max(upsell_otp_ts) AS upsell_otp_ts, max(upsell_sub_ts) AS upsell_sub_ts,
         max(downgrade_otp_ts) AS downgrade_otp_ts, max(downgrade_sub_ts) AS downgrade_sub_ts,
         max(core_cross_sell_otp_ts) AS core_cross_sell_otp_ts,
         max(core_cross_sell_sub_ts) AS core_cross_sell_sub_ts,
         max(companion_cross_sell_otp_ts) AS companion_cross_sell_otp_ts,
         max(companion_cross_sell_sub_ts) AS companion_cross_sell_sub_ts
  FROM u GROUP BY customer_id, order_id_adjusted, is_order_pending, order_created_ts,
                  prior_order_id, prior_order_created_ts),
tr AS (
  SELECT *,
         CAST(len(list_distinct(list_filter([upsell_otp_ts, upsell_sub_ts, downgrade_otp_ts,
              downgrade_sub_ts, core_cross_sell_otp_ts, core_cross_sell_sub_ts,
              companion_cross_sell_otp_ts, companion_cross_sell_sub_ts],
              lambda x: x IS NOT NULL))) AS INTEGER) AS unique_action_ts_count,
         list_max([upsell_otp_ts, upsell_sub_ts, downgrade_otp_ts, downgrade_sub_ts,
                   core_cross_sell_otp_ts, core_cross_sell_sub_ts, companion_cross_sell_otp_ts,
                   companion_cross_sell_sub_ts]) AS max_action_timestamp
  FROM ot)
SELECT order_id, companion_cross_sell_otp, companion_cross_sell_sub FROM fl
