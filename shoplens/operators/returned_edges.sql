-- One RETURNED edge per returned line of a known customer on an active variant.
SELECT r.return_item_id, o.user_id, oi.sku, r.return_created_at AS ts, r.quantity AS qty, r.return_id
FROM return_items r
JOIN shop_orders o ON o.order_id = r.order_id
JOIN order_items oi ON oi.order_item_id = r.order_item_id
WHERE o.user_id IN (SELECT user_id FROM shoppers)
  AND oi.sku IN (SELECT sku FROM variants WHERE status = 'active')
