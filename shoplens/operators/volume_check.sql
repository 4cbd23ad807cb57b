-- Row counts of the core tables against a minimum of 1 (distinct events for the log).
SELECT 'shoppers' AS table_name, count(*) AS row_count, CAST(1 AS BIGINT) AS minimum, count(*) >= 1 AS passed FROM shoppers
UNION ALL SELECT 'products', count(*), 1, count(*) >= 1 FROM products
UNION ALL SELECT 'shop_orders', count(*), 1, count(*) >= 1 FROM shop_orders
UNION ALL SELECT 'event_log', count(DISTINCT event_id), 1, count(DISTINCT event_id) >= 1 FROM event_log
