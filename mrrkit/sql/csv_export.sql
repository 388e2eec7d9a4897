-- Rows written per exported table: every row as given.
SELECT 'customers' AS "table", count(*) AS rows FROM customers
UNION ALL
SELECT 'mrr_events', count(*) FROM mrr_events
