-- The refreshed spec collection: documents with a SKU, missing attributes as an empty map.
SELECT spec_id, sku, category, coalesce(attributes, MAP {}::MAP(VARCHAR, VARCHAR)) AS attributes, updated_at
FROM product_specs WHERE sku IS NOT NULL
