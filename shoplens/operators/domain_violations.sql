-- Rows breaking not-null, allowed-value, length and range rules, per table, column and rule.
WITH items AS (SELECT unnest(items, recursive := true) FROM carts),
pays AS (SELECT unnest(payments, recursive := true) FROM shop_orders)
SELECT 'products' AS table_name, 'status' AS column_name, 'enum' AS rule, count(*) FILTER (WHERE status NOT IN ('active','discontinued','draft')) AS violations FROM products
UNION ALL SELECT 'variants', 'status', 'enum', count(*) FILTER (WHERE status NOT IN ('active','discontinued')) FROM variants
UNION ALL SELECT 'variants', 'price', 'not_null', count(*) FILTER (WHERE price IS NULL) FROM variants
UNION ALL SELECT 'variants', 'sku', 'length', count(*) FILTER (WHERE length(sku) > 64) FROM variants
UNION ALL SELECT 'variants', 'currency', 'length', count(*) FILTER (WHERE length(currency) > 3) FROM variants
UNION ALL SELECT 'inventory', 'sku', 'length', count(*) FILTER (WHERE length(sku) > 64) FROM inventory
UNION ALL SELECT 'inventory', 'qty_available', 'check', count(*) FILTER (WHERE qty_available < 0) FROM inventory
UNION ALL SELECT 'inventory', 'qty_reserved', 'check', count(*) FILTER (WHERE qty_reserved < 0) FROM inventory
UNION ALL SELECT 'carts', 'status', 'enum', count(*) FILTER (WHERE status NOT IN ('active','abandoned','converted')) FROM carts
UNION ALL SELECT 'carts', 'items.sku', 'length', count(*) FILTER (WHERE length(sku) > 64) FROM items
UNION ALL SELECT 'carts', 'items.quantity', 'check', count(*) FILTER (WHERE quantity <= 0) FROM items
UNION ALL SELECT 'shop_orders', 'status', 'enum', count(*) FILTER (WHERE status NOT IN ('placed','paid','shipped','delivered','cancelled','refunded','partially_refunded')) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'payments.payment_type', 'enum', count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN ('credit_card','bank_account')) FROM pays
UNION ALL SELECT 'shop_orders', 'payments.status', 'enum', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('authorized','captured','declined','refunded','partially_refunded')) FROM pays
UNION ALL SELECT 'order_items', 'sku', 'not_null', count(*) FILTER (WHERE sku IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'quantity', 'not_null', count(*) FILTER (WHERE quantity IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'sku', 'length', count(*) FILTER (WHERE length(sku) > 64) FROM order_items
UNION ALL SELECT 'order_items', 'quantity', 'check', count(*) FILTER (WHERE quantity <= 0) FROM order_items
UNION ALL SELECT 'return_items', 'return_status', 'enum', count(*) FILTER (WHERE return_status NOT IN ('initiated','received','refunded','exchanged','rejected')) FROM return_items
UNION ALL SELECT 'return_items', 'quantity', 'check', count(*) FILTER (WHERE quantity <= 0) FROM return_items
UNION ALL SELECT 'event_log', 'event_type', 'enum', count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view','search','cart_add','cart_remove','checkout')) FROM event_log
UNION ALL SELECT 'event_log', 'event_type', 'not_null', count(*) FILTER (WHERE event_type IS NULL) FROM event_log
UNION ALL SELECT 'event_log', 'sku', 'length', count(*) FILTER (WHERE length(sku) > 64) FROM event_log
UNION ALL SELECT 'shoppers', 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM shoppers
UNION ALL SELECT 'shoppers', 'password_hash', 'not_null', count(*) FILTER (WHERE password_hash IS NULL) FROM shoppers
UNION ALL SELECT 'shoppers', 'email', 'length', count(*) FILTER (WHERE length(email) > 255) FROM shoppers
