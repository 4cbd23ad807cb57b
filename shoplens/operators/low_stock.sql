-- Active variants with fewer than 5 units available.
SELECT i.sku, p.name, p.brand, p.manufacturer, i.qty_available
FROM inventory i
JOIN variants v ON v.sku = i.sku AND v.status = 'active'
JOIN products p ON p.product_id = v.product_id
WHERE i.qty_available < 5
