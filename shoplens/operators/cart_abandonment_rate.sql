-- Percent of carts created from 2025-08-02 00:00 through 2025-09-01 00:00 UTC that did not convert.
SELECT CAST(round(100.0 * count(DISTINCT CASE WHEN status <> 'converted' THEN cart_id END)
                  / nullif(count(DISTINCT cart_id), 0), 2) AS DOUBLE) AS pct_abandoned
FROM carts
WHERE timezone('UTC', created_at) BETWEEN TIMESTAMP '2025-08-02 00:00:00' AND TIMESTAMP '2025-09-01 00:00:00'
