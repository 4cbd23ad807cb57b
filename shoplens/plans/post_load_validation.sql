-- Post-load checks: orphan keys, row minimums of 1, cart statuses and the event time range.
WITH items AS (SELECT unnest(items).sku AS sku FROM carts)
SELECT 'orphan_cart_lines' AS "check", CAST(count(*) AS VARCHAR) AS value, count(*) = 0 AS passed
FROM items WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM variants WHERE sku IS NOT NULL)
UNION ALL
SELECT 'orphan_order_lines', CAST(count(*) AS VARCHAR), count(*) = 0 FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'orphan_event_sessions', CAST(count(DISTINCT event_id) AS VARCHAR), count(DISTINCT event_id) = 0 FROM event_log
WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL)
UNION ALL SELECT 'rows_shoppers', CAST(count(*) AS VARCHAR), count(*) >= 1 FROM shoppers
UNION ALL SELECT 'rows_products', CAST(count(*) AS VARCHAR), count(*) >= 1 FROM products
UNION ALL SELECT 'rows_shop_orders', CAST(count(*) AS VARCHAR), count(*) >= 1 FROM shop_orders
UNION ALL SELECT 'rows_event_log', CAST(count(DISTINCT event_id) AS VARCHAR), count(DISTINCT event_id) >= 1 FROM event_log
UNION ALL SELECT 'carts_' || coalesce(status, 'null'), CAST(count(*) AS VARCHAR), true FROM carts GROUP BY status
UNION ALL SELECT 'event_min_time', strftime(timezone('UTC', min(created_at)), '%Y-%m-%dT%H:%M:%S.%fZ'), true FROM event_log
UNION ALL SELECT 'event_max_time', strftime(timezone('UTC', max(created_at)), '%Y-%m-%dT%H:%M:%S.%fZ'), true FROM event_log
