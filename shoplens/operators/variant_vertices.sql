-- One Variant vertex per active variant; colour and size from its latest spec document.
WITH ranked AS (
  SELECT sku, attributes,
         row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, spec_id DESC) AS rk
  FROM product_specs WHERE sku IS NOT NULL
)
SELECT v.sku, v.currency, r.attributes['color'] AS color, r.attributes['size'] AS size
FROM variants v LEFT JOIN ranked r ON r.sku = v.sku AND r.rk = 1
WHERE v.status = 'active'
