-- Churn share and mean tenure per (plan, channel) pair.
WITH u AS (SELECT DISTINCT * FROM customers)
SELECT plan, channel, count(*) AS total_customers, CAST(sum(churned) AS BIGINT) AS churned_customers,
       sum(churned) / count(*) AS churn_rate, avg(tenure_months) AS avg_tenure
FROM u GROUP BY plan, channel
