-- Key values held by more than one row, per primary-key or unique constraint.
WITH keys AS (
  SELECT 'categories.category_id' AS c, CAST(category_id AS VARCHAR) AS k FROM categories
  UNION ALL SELECT 'products.product_id', CAST(product_id AS VARCHAR) FROM products
  UNION ALL SELECT 'variants.sku', sku FROM variants
  UNION ALL SELECT 'inventory.sku', sku FROM inventory
  UNION ALL SELECT 'product_specs.spec_id', spec_id FROM product_specs
  UNION ALL SELECT 'shoppers.user_id', CAST(user_id AS VARCHAR) FROM shoppers
  UNION ALL SELECT 'web_sessions.session_id', CAST(session_id AS VARCHAR) FROM web_sessions
  UNION ALL SELECT 'event_log.event_id', CAST(event_id AS VARCHAR) FROM event_log
  UNION ALL SELECT 'carts.cart_id', CAST(cart_id AS VARCHAR) FROM carts
  UNION ALL SELECT 'shop_orders.order_id', CAST(order_id AS VARCHAR) FROM shop_orders
  UNION ALL SELECT 'order_items.order_item_id', CAST(order_item_id AS VARCHAR) FROM order_items
  UNION ALL SELECT 'return_items.return_item_id', CAST(return_item_id AS VARCHAR) FROM return_items
  UNION ALL SELECT 'categories.name', name FROM categories
  UNION ALL SELECT 'shoppers.email', lower(email) FROM shoppers
  UNION ALL SELECT 'carts.items.cart_item_id', CAST(i.cart_item_id AS VARCHAR) FROM (SELECT unnest(items) AS i FROM carts)
  UNION ALL SELECT 'carts.items(cart_id,sku)', CAST(cart_id AS VARCHAR) || '|' || i.sku FROM (SELECT cart_id, unnest(items) AS i FROM carts)
  UNION ALL SELECT 'shop_orders.payments.payment_txn_id', CAST(p.payment_txn_id AS VARCHAR) FROM (SELECT unnest(payments) AS p FROM shop_orders)
  UNION ALL SELECT 'shop_orders.payments.provider_ref', p.provider_ref FROM (SELECT unnest(payments) AS p FROM shop_orders)
)
SELECT c AS "constraint", k AS key_value, count(*) AS n
FROM keys WHERE k IS NOT NULL GROUP BY c, k HAVING count(*) > 1
