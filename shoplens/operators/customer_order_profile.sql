-- Orders, recency, mean gap, lifetime value and returned lines per known customer.
WITH o AS (
  SELECT o.* FROM shop_orders o JOIN shoppers s ON s.user_id = o.user_id
), dated AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS d,
         row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS rk
  FROM o WHERE order_date IS NOT NULL
), gaps AS (
  SELECT a.user_id, CAST(round(CAST(avg(date_diff('day', a.d, b.d)) AS DECIMAL(20,6)), 4) AS DOUBLE) AS g
  FROM dated a LEFT JOIN dated b ON b.user_id = a.user_id AND b.rk = a.rk + 1
  GROUP BY a.user_id
), rl AS (
  SELECT o.user_id, count(*) AS n
  FROM return_items r JOIN o ON o.order_id = r.order_id GROUP BY o.user_id
), agg AS (
  SELECT user_id, count(DISTINCT order_id) AS total_orders,
         CAST(min(date_diff('day', CAST(timezone('UTC', order_date) AS DATE), DATE '2025-09-10')) AS INTEGER)
           AS days_since_last_order,
         CAST(sum(total_amount) AS DECIMAL(20,2)) AS lifetime_value
  FROM o GROUP BY user_id
)
SELECT agg.user_id, agg.total_orders, agg.days_since_last_order, gaps.g AS avg_days_between_order,
       agg.lifetime_value, coalesce(rl.n, 0) AS returned_lines
FROM agg LEFT JOIN gaps USING (user_id) LEFT JOIN rl USING (user_id)
