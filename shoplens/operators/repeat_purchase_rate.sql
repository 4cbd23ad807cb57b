-- Percent of ordering customers whose second order day is within 30, 60 or 90 days of the first.
WITH d AS (
  SELECT user_id, CAST(timezone('UTC', order_date) AS DATE) AS day,
         row_number() OVER (PARTITION BY user_id ORDER BY CAST(timezone('UTC', order_date) AS DATE), order_id) AS rk
  FROM shop_orders WHERE order_date IS NOT NULL AND user_id IS NOT NULL
), u AS (
  SELECT a.user_id, date_diff('day', a.day, b.day) AS gap
  FROM d a LEFT JOIN d b ON b.user_id = a.user_id AND b.rk = 2
  WHERE a.rk = 1
), h AS (SELECT unnest([30, 60, 90]) AS horizon_days)
SELECT CAST(h.horizon_days AS INTEGER) AS horizon_days, count(*) AS customers,
       CAST(round(100.0 * count(*) FILTER (WHERE u.gap <= h.horizon_days) / count(*), 2) AS DOUBLE) AS pct_repeat
FROM u, h GROUP BY h.horizon_days
