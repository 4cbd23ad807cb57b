-- Spec documents of category 'Apparel', matched exactly.
SELECT spec_id, sku, category, attributes
FROM product_specs
WHERE category = 'Apparel'
