-- Top 3 product names by orders shared with a headphones or earbuds product,
-- as a self-join of purchased lines on the order.
WITH purchased AS (
  SELECT oi.order_id, p.product_id, p.name
  FROM order_items oi
  JOIN shop_orders o ON o.order_id = oi.order_id
  JOIN shoppers s ON s.user_id = o.user_id
  JOIN variants v ON v.sku = oi.sku AND v.status = 'active'
  JOIN products p ON p.product_id = v.product_id AND p.status = 'active'
  JOIN categories c ON c.category_id = p.category_id
), seeds AS (
  SELECT * FROM purchased
  WHERE lower(name) LIKE '%headphones%' OR lower(name) LIKE '%earbuds%'
)
SELECT other.name, count(DISTINCT other.order_id) AS cnt
FROM seeds JOIN purchased other ON other.order_id = seeds.order_id
WHERE NOT (lower(other.name) LIKE '%headphones%' OR lower(other.name) LIKE '%earbuds%')
GROUP BY other.name
ORDER BY cnt DESC, other.name
LIMIT 3
