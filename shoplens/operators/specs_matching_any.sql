-- Apparel spec documents with color 'Blue' or size 'L', matched exactly.
SELECT spec_id, sku, category,
       attributes['color'] AS color, attributes['size'] AS size, attributes['material'] AS material
FROM product_specs
WHERE category = 'Apparel'
  AND (coalesce(attributes['color'] = 'Blue', false) OR coalesce(attributes['size'] = 'L', false))
