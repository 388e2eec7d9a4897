-- Active customers' snapshot MRR against their 2024-12 ledger MRR.
WITH a AS (SELECT DISTINCT customer_id, mrr FROM customers WHERE churned = 0),
l AS (SELECT customer_id, CAST(sum(mrr) AS BIGINT) AS ledger_mrr FROM (SELECT DISTINCT * FROM mrr_events) WHERE month = '2024-12' GROUP BY 1)
SELECT a.customer_id, a.mrr AS snapshot_mrr, l.ledger_mrr, l.ledger_mrr - a.mrr AS difference
FROM a LEFT JOIN l ON l.customer_id = a.customer_id
