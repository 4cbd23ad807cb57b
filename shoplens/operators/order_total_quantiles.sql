-- Per shipping option: the smallest total whose cumulative share reaches 0.5, 0.9 and 0.99.
WITH o AS (
  SELECT shipping_option, CAST(total_amount AS DOUBLE) AS v,
         cume_dist() OVER (PARTITION BY shipping_option ORDER BY total_amount) AS cd
  FROM shop_orders WHERE total_amount IS NOT NULL
), ps AS (SELECT unnest([0.5, 0.9, 0.99]) AS p)
SELECT o.shipping_option, ps.p, min(o.v) AS value
FROM o, ps WHERE o.cd >= ps.p
GROUP BY o.shipping_option, ps.p
