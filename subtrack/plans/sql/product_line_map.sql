-- Variant to product-line flags over all lines.
SELECT DISTINCT product_variant_id,
       coalesce(is_core AND is_qualified_product AND line_item_purchase_type <> 'Free Gift', false)
         AS is_core_line,
       coalesce(is_companion AND line_item_purchase_type <> 'Free Gift', false) AS is_companion_line
FROM order_lines
