-- Views per add, adds per checkout and the view share of the top tenth of viewed products.
WITH ev AS (SELECT DISTINCT event_id, event_type, sku FROM event_log),
counts AS (
  SELECT count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'cart_add') AS adds,
         count(*) FILTER (WHERE event_type = 'checkout') AS checkouts
  FROM ev
), per_product AS (
  SELECT v.product_id, count(*) AS n
  FROM ev JOIN variants v ON v.sku = ev.sku JOIN products p ON p.product_id = v.product_id
  WHERE ev.event_type = 'view' GROUP BY v.product_id
), ranked AS (
  SELECT n, row_number() OVER (ORDER BY n DESC, product_id) AS rk, count(*) OVER () AS np FROM per_product
)
SELECT CAST(views AS DOUBLE) / nullif(adds, 0) AS views_per_add,
       CAST(adds AS DOUBLE) / nullif(checkouts, 0) AS adds_per_checkout,
       (SELECT CAST(sum(n) FILTER (WHERE rk <= ceil(np * 0.1)) AS DOUBLE) / sum(n) FROM ranked)
         AS top_decile_view_share
FROM counts
