-- Spec documents whose non-null SKU names no variant.
SELECT spec_id, sku FROM product_specs
WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM variants WHERE sku IS NOT NULL)
