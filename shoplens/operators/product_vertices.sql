-- One Product vertex per active product with a known category.
SELECT p.product_id, p.name, p.brand, c.name AS category
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.status = 'active'
