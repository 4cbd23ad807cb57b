-- One PURCHASED edge per order line of a known customer on an active variant.
SELECT oi.order_item_id, o.user_id, oi.sku, o.order_date AS ts, oi.quantity AS qty, oi.order_id
FROM order_items oi
JOIN shop_orders o ON o.order_id = oi.order_id
WHERE o.user_id IN (SELECT user_id FROM shoppers)
  AND oi.sku IN (SELECT sku FROM variants WHERE status = 'active')
