-- Variant to family flags over qualified, non-gift lines.
SELECT DISTINCT product_variant_id,
       coalesce(is_full_size_core, false) AND (flavor IS NULL OR flavor = 'Original') AS is_base,
       coalesce(is_full_size_core AND flavor IN ('Citrus', 'Tropical', 'Berry'), false) AS is_premium,
       coalesce(is_full_size_companion, false) AS is_companion
FROM order_lines
WHERE is_qualified_product AND line_item_purchase_type IS NOT NULL
  AND line_item_purchase_type <> 'Free Gift'
