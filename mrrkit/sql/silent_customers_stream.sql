WITH rows AS (SELECT DISTINCT * REPLACE (CAST(loaded_at AS TIMESTAMP) AS loaded_at), CAST(month || '-01' AS DATE) AS m FROM mrr_events),
months AS (SELECT CAST(unnest(generate_series(DATE '2022-02-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
before AS (
    SELECT r.customer_id, n.m, sum(r.mrr) AS last_mrr FROM rows r JOIN months n ON r.m = n.m - INTERVAL 1 MONTH
    WHERE r.loaded_at <= n.m + INTERVAL 1 MONTH + INTERVAL 30 DAY GROUP BY ALL HAVING sum(r.mrr) > 0
)
SELECT b.customer_id, strftime(b.m, '%Y-%m') AS month, CAST(last_mrr AS BIGINT) AS last_mrr, min(r.loaded_at) AS arrived_at
FROM before b LEFT JOIN rows r ON r.customer_id = b.customer_id AND r.m = b.m
GROUP BY b.customer_id, b.m, last_mrr
HAVING min(r.loaded_at) IS NULL OR min(r.loaded_at) > b.m + INTERVAL 1 MONTH + INTERVAL 30 DAY
