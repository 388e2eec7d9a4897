-- The month with the highest billable MRR, earliest on a tie.
WITH b AS (SELECT DISTINCT * FROM mrr_events WHERE event_type <> 'churned'),
m AS (SELECT month, sum(mrr) AS mrr FROM b GROUP BY month)
SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_dt, mrr / 1000000.0 AS mrr_m
FROM m ORDER BY mrr DESC, month LIMIT 1
