-- Daily active users, sessions, carts, orders, revenue and abandonment per UTC day.
WITH u AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(DISTINCT user_id) AS active_users
           FROM event_log WHERE created_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS sessions
      FROM web_sessions WHERE created_at IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS carts,
             count(*) FILTER (WHERE status <> 'converted') AS nc
      FROM carts WHERE created_at IS NOT NULL GROUP BY 1),
o AS (SELECT CAST(timezone('UTC', order_date) AS DATE) AS day, count(*) AS orders,
             sum(total_amount) FILTER (WHERE status <> 'cancelled') AS revenue
      FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
days AS (SELECT day FROM u UNION SELECT day FROM s UNION SELECT day FROM c UNION SELECT day FROM o)
SELECT days.day, coalesce(active_users, 0) AS active_users, coalesce(sessions, 0) AS sessions,
       coalesce(carts, 0) AS carts, coalesce(orders, 0) AS orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(round(100.0 * nc / nullif(carts, 0), 2) AS DOUBLE) AS pct_abandoned
FROM days LEFT JOIN u USING (day) LEFT JOIN s USING (day) LEFT JOIN c USING (day) LEFT JOIN o USING (day)
WHERE coalesce(active_users, 0) + coalesce(sessions, 0) + coalesce(carts, 0) + coalesce(orders, 0) > 0
