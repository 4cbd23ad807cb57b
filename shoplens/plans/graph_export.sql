-- Rows written per vertex label and edge type by a full graph refresh.
SELECT 'Customer' AS element, 'vertex' AS kind, count(*) AS row_count FROM (
SELECT user_id, first_name, last_name, address.city AS city, address.state AS state FROM shoppers
)
UNION ALL
SELECT 'Product' AS element, 'vertex' AS kind, count(*) AS row_count FROM (
SELECT p.product_id, p.name, p.brand, c.name AS category
FROM products p JOIN categories c ON c.category_id = p.category_id
WHERE p.status = 'active'
)
UNION ALL
SELECT 'Variant' AS element, 'vertex' AS kind, count(*) AS row_count FROM (
WITH ranked AS (
  SELECT sku, attributes,
         row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, spec_id DESC) AS rk
  FROM product_specs WHERE sku IS NOT NULL
)
SELECT v.sku, v.currency, r.attributes['color'] AS color, r.attributes['size'] AS size
FROM variants v LEFT JOIN ranked r ON r.sku = v.sku AND r.rk = 1
WHERE v.status = 'active'
)
UNION ALL
SELECT 'SearchTerm' AS element, 'vertex' AS kind, count(*) AS row_count FROM (
SELECT DISTINCT term FROM (
  SELECT CASE WHEN json_valid(metadata_json) THEN coalesce(
           json_extract_string(metadata_json, '$.query'),
           json_extract_string(metadata_json, '$.term'),
           json_extract_string(metadata_json, '$.q')) END AS term
  FROM event_log
  WHERE event_type = 'search' AND user_id IN (SELECT user_id FROM shoppers)
) WHERE term IS NOT NULL
)
UNION ALL
SELECT 'OF_PRODUCT' AS element, 'edge' AS kind, count(*) AS row_count FROM (
SELECT v.sku, v.product_id
FROM variants v
JOIN products p ON p.product_id = v.product_id AND p.status = 'active'
JOIN categories c ON c.category_id = p.category_id
WHERE v.status = 'active'
)
UNION ALL
SELECT 'VIEWED' AS element, 'edge' AS kind, count(*) AS row_count FROM (
WITH op AS (
  SELECT v.sku, v.product_id
  FROM variants v
  JOIN products p ON p.product_id = v.product_id AND p.status = 'active'
  JOIN categories c ON c.category_id = p.category_id
  WHERE v.status = 'active'
)
SELECT e.user_id, op.product_id, arg_min_null(e.created_at, e.event_id) AS first_ts, arg_max_null(e.created_at, e.event_id) AS last_ts
FROM (SELECT DISTINCT * FROM event_log) e
JOIN op ON op.sku = e.sku
WHERE e.event_type = 'view' AND e.user_id IN (SELECT user_id FROM shoppers)
GROUP BY e.user_id, op.product_id
)
UNION ALL
SELECT 'ADDED_TO_CART' AS element, 'edge' AS kind, count(*) AS row_count FROM (
SELECT DISTINCT e.event_id, e.user_id, e.sku, e.created_at AS ts, e.session_id, e.device_id
FROM event_log e
WHERE e.event_type = 'cart_add'
  AND e.user_id IN (SELECT user_id FROM shoppers)
  AND e.sku IN (SELECT sku FROM variants WHERE status = 'active')
)
UNION ALL
SELECT 'REMOVED_FROM_CART' AS element, 'edge' AS kind, count(*) AS row_count FROM (
SELECT DISTINCT e.event_id, e.user_id, e.sku, e.created_at AS ts, e.session_id, e.device_id
FROM event_log e
WHERE e.event_type = 'cart_remove'
  AND e.user_id IN (SELECT user_id FROM shoppers)
  AND e.sku IN (SELECT sku FROM variants WHERE status = 'active')
)
UNION ALL
SELECT 'SEARCHED' AS element, 'edge' AS kind, count(*) AS row_count FROM (
SELECT * FROM (
  SELECT DISTINCT event_id, user_id,
         CASE WHEN json_valid(metadata_json) THEN coalesce(
           json_extract_string(metadata_json, '$.query'),
           json_extract_string(metadata_json, '$.term'),
           json_extract_string(metadata_json, '$.q')) END AS term,
         created_at AS ts, session_id, device_id
  FROM event_log
  WHERE event_type = 'search' AND user_id IN (SELECT user_id FROM shoppers)
) WHERE term IS NOT NULL
)
UNION ALL
SELECT 'PURCHASED' AS element, 'edge' AS kind, count(*) AS row_count FROM (
SELECT oi.order_item_id, o.user_id, oi.sku, o.order_date AS ts, oi.quantity AS qty, oi.order_id
FROM order_items oi
JOIN shop_orders o ON o.order_id = oi.order_id
WHERE o.user_id IN (SELECT user_id FROM shoppers)
  AND oi.sku IN (SELECT sku FROM variants WHERE status = 'active')
)
UNION ALL
SELECT 'RETURNED' AS element, 'edge' AS kind, count(*) AS row_count FROM (
SELECT r.return_item_id, o.user_id, oi.sku, r.return_created_at AS ts, r.quantity AS qty, r.return_id
FROM return_items r
JOIN shop_orders o ON o.order_id = r.order_id
JOIN order_items oi ON oi.order_item_id = r.order_item_id
WHERE o.user_id IN (SELECT user_id FROM shoppers)
  AND oi.sku IN (SELECT sku FROM variants WHERE status = 'active')
)
