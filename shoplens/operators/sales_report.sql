-- Orders, units and revenue per currency, month and category, with subtotals.
WITH sales AS (
  SELECT i.order_id, i.quantity, v.price * i.quantity AS amount, upper(coalesce(v.currency, 'USD')) AS currency,
         CAST(date_trunc('month', o.order_date) AS DATE) AS month, c.name AS category
  FROM order_items i
  JOIN shop_orders o ON o.order_id = i.order_id AND o.order_date IS NOT NULL AND o.status <> 'cancelled'
  JOIN variants v ON v.sku = i.sku
  LEFT JOIN products p ON p.product_id = v.product_id
  LEFT JOIN categories c ON c.category_id = p.category_id
)
SELECT 'month_category' AS level, currency, month, category, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue
FROM sales GROUP BY currency, month, category
UNION ALL
SELECT 'month', currency, month, NULL, count(DISTINCT order_id), sum(quantity), sum(amount) FROM sales GROUP BY currency, month
UNION ALL
SELECT 'category', currency, NULL, category, count(DISTINCT order_id), sum(quantity), sum(amount) FROM sales GROUP BY currency, category
UNION ALL
SELECT 'total', currency, NULL, NULL, count(DISTINCT order_id), sum(quantity), sum(amount) FROM sales GROUP BY currency
