-- Billable MRR and paying customers per plan and month.
WITH b AS (SELECT DISTINCT * FROM mrr_events WHERE event_type <> 'churned')
SELECT plan, month, CAST(sum(mrr) AS BIGINT) AS mrr, count(DISTINCT customer_id) AS customers
FROM b GROUP BY plan, month
