-- Per cart and device type: distinct cart lines and the sum of unit prices.
WITH items AS (
  SELECT c.cart_id, c.session_id, unnest(c.items, recursive := true)
  FROM carts c
), devices AS (
  SELECT DISTINCT d.device_id, d.device_type
  FROM (SELECT unnest(devices) AS d FROM shoppers)
)
SELECT i.cart_id, d.device_type, count(DISTINCT i.cart_item_id) AS item_count,
       CAST(sum(v.price) AS DECIMAL(20,2)) AS total_price
FROM items i
JOIN web_sessions ws ON ws.session_id = i.session_id
JOIN devices d ON d.device_id = ws.device_id
JOIN variants v ON v.sku = i.sku
GROUP BY i.cart_id, d.device_type
