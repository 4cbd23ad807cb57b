-- Per product: view and cart-add events, units sold and units returned.
WITH sp AS (SELECT v.sku, v.product_id FROM variants v JOIN products p ON p.product_id = v.product_id),
ev AS (
  SELECT sp.product_id,
         count(DISTINCT e.event_id) FILTER (WHERE e.event_type = 'view') AS views,
         count(DISTINCT e.event_id) FILTER (WHERE e.event_type = 'cart_add') AS adds
  FROM event_log e JOIN sp ON sp.sku = e.sku GROUP BY sp.product_id
), sold AS (
  SELECT sp.product_id, sum(coalesce(oi.quantity, 0)) AS units_sold
  FROM order_items oi JOIN sp ON sp.sku = oi.sku GROUP BY sp.product_id
), ret AS (
  SELECT sp.product_id, sum(coalesce(r.quantity, 0)) AS units_returned
  FROM return_items r JOIN order_items oi ON oi.order_item_id = r.order_item_id
  JOIN sp ON sp.sku = oi.sku GROUP BY sp.product_id
), ids AS (SELECT product_id FROM ev UNION SELECT product_id FROM sold UNION SELECT product_id FROM ret)
SELECT ids.product_id, coalesce(ev.views, 0) AS views, coalesce(ev.adds, 0) AS adds,
       CAST(coalesce(sold.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(ret.units_returned, 0) AS BIGINT) AS units_returned
FROM ids LEFT JOIN ev USING (product_id) LEFT JOIN sold USING (product_id) LEFT JOIN ret USING (product_id)
WHERE coalesce(ev.views, 0) <> 0 OR coalesce(ev.adds, 0) <> 0
   OR coalesce(sold.units_sold, 0) <> 0 OR coalesce(ret.units_returned, 0) <> 0
