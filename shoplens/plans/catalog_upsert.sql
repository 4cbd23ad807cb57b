-- The merged spec snapshot: the latest document per SKU (ties to the greatest spec_id).
SELECT sku, spec_id, category, attributes, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC, spec_id DESC) AS rk
  FROM product_specs WHERE sku IS NOT NULL AND updated_at IS NOT NULL
) WHERE rk = 1
