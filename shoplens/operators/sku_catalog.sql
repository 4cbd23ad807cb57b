-- Sellable SKUs with product, category, price, stock and standard code.
WITH rows AS (
  SELECT v.sku, v.product_id, p.name AS product_name, c.name AS category, v.price, i.qty_available
  FROM variants v
  JOIN products p ON p.product_id = v.product_id
  JOIN categories c ON c.category_id = p.category_id
  JOIN inventory i ON i.sku = v.sku
)
SELECT *, printf('SKU-%07d-%d', product_id,
                 row_number() OVER (PARTITION BY product_id ORDER BY sku)) AS code
FROM rows
