-- Six family x mode booleans per order with a qualified line.
WITH fam AS (
  SELECT DISTINCT product_variant_id,
         coalesce(is_full_size_core, false) AND (flavor IS NULL OR flavor = 'Original') AS b,
         coalesce(is_full_size_core AND flavor IN ('Citrus', 'Tropical', 'Berry'), false) AS p,
         coalesce(is_full_size_companion, false) AS c
  FROM order_lines
  WHERE is_qualified_product AND line_item_purchase_type IS NOT NULL
    AND line_item_purchase_type <> 'Free Gift'),
q AS (
  SELECT l.order_id, l.line_item_purchase_type AS t, f.b, f.p, f.c
  FROM order_lines l LEFT JOIN fam f USING (product_variant_id)
  WHERE l.is_qualified_product)
SELECT order_id, struct_pack(
  base_otp := coalesce(bool_or(t = 'OTP' AND b), false),
  base_sub := coalesce(bool_or(t = 'Subscription' AND b), false),
  premium_otp := coalesce(bool_or(t = 'OTP' AND p), false),
  premium_sub := coalesce(bool_or(t = 'Subscription' AND p), false),
  companion_otp := coalesce(bool_or(t = 'OTP' AND c), false),
  companion_sub := coalesce(bool_or(t = 'Subscription' AND c), false)) AS basket
FROM q GROUP BY order_id
