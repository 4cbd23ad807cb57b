-- Active variants of Product vertices.
SELECT v.sku, v.product_id
FROM variants v
JOIN products p ON p.product_id = v.product_id AND p.status = 'active'
JOIN categories c ON c.category_id = p.category_id
WHERE v.status = 'active'
