-- Unrounded channel figures, null channel left out.
WITH u AS (SELECT DISTINCT * FROM customers WHERE channel IS NOT NULL)
SELECT channel, count(*) AS customers, avg(churned) AS churn_rate, avg(mrr) AS avg_mrr, avg(tenure_months) AS avg_tenure
FROM u GROUP BY channel
