-- Carts per stored status.
SELECT status, count(*) AS n FROM carts GROUP BY status
