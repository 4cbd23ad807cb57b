-- Mean calendar-day gap between consecutive orders, by ranking orders and
-- joining each to the next one.
WITH dated AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS d,
         row_number() OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS rk
  FROM shop_orders WHERE order_date IS NOT NULL
), gaps AS (
  SELECT a.user_id, date_diff('day', a.d, b.d) AS gap
  FROM dated a LEFT JOIN dated b ON b.user_id = a.user_id AND b.rk = a.rk + 1
)
SELECT user_id, CAST(round(CAST(avg(gap) AS DECIMAL(20,6)), 4) AS DOUBLE) AS avg_days_between_order
FROM gaps GROUP BY user_id
