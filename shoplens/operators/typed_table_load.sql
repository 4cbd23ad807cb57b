-- Stored rows per shop table.
SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'variants', count(*) FROM variants
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'product_specs', count(*) FROM product_specs
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
UNION ALL SELECT 'web_sessions', count(*) FROM web_sessions
UNION ALL SELECT 'event_log', count(*) FROM event_log
UNION ALL SELECT 'carts', count(*) FROM carts
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'return_items', count(*) FROM return_items
