-- Billable MRR per month, month as a date and in millions.
WITH b AS (SELECT DISTINCT * FROM mrr_events WHERE event_type <> 'churned')
SELECT month, CAST(sum(mrr) AS BIGINT) AS mrr,
       CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_dt,
       sum(mrr) / 1000000.0 AS mrr_m
FROM b GROUP BY month
