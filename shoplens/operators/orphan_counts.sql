-- Child rows whose non-null key matches no parent key, per declared reference.
WITH devices AS (SELECT unnest(devices).device_id AS device_id FROM shoppers),
items AS (SELECT unnest(items).sku AS sku FROM carts)
SELECT 'products.category_id' AS child, 'categories' AS parent, count(*) AS orphans FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
UNION ALL SELECT 'variants.product_id', 'products', count(*) FROM variants WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'inventory.sku', 'variants', count(*) FROM inventory WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM variants WHERE sku IS NOT NULL)
UNION ALL SELECT 'web_sessions.user_id', 'shoppers', count(*) FROM web_sessions WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL)
UNION ALL SELECT 'event_log.user_id', 'shoppers', count(DISTINCT event_id) FROM event_log WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL)
UNION ALL SELECT 'carts.user_id', 'shoppers', count(*) FROM carts WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL)
UNION ALL SELECT 'shop_orders.user_id', 'shoppers', count(*) FROM shop_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL)
UNION ALL SELECT 'event_log.session_id', 'web_sessions', count(DISTINCT event_id) FROM event_log WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL)
UNION ALL SELECT 'carts.session_id', 'web_sessions', count(*) FROM carts WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL)
UNION ALL SELECT 'web_sessions.device_id', 'shoppers', count(*) FROM web_sessions WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
UNION ALL SELECT 'event_log.device_id', 'shoppers', count(DISTINCT event_id) FROM event_log WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
UNION ALL SELECT 'carts.items.sku', 'variants', count(*) FROM items WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM variants WHERE sku IS NOT NULL)
UNION ALL SELECT 'order_items.sku', 'variants', count(*) FROM order_items WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM variants WHERE sku IS NOT NULL)
UNION ALL SELECT 'shop_orders.cart_id', 'carts', count(*) FROM shop_orders WHERE cart_id IS NOT NULL AND cart_id NOT IN (SELECT cart_id FROM carts WHERE cart_id IS NOT NULL)
UNION ALL SELECT 'order_items.order_id', 'shop_orders', count(*) FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'return_items.order_id', 'shop_orders', count(*) FROM return_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'return_items.order_item_id', 'order_items', count(*) FROM return_items WHERE order_item_id IS NOT NULL AND order_item_id NOT IN (SELECT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)
