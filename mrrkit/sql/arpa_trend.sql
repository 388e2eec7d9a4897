-- Billable MRR, paying customers and revenue per paying account per month.
WITH b AS (SELECT DISTINCT * FROM mrr_events WHERE event_type <> 'churned')
SELECT month, CAST(sum(mrr) AS BIGINT) AS mrr, count(DISTINCT customer_id) AS paying_customers,
       sum(mrr) / count(DISTINCT customer_id) AS arpa
FROM b GROUP BY month
