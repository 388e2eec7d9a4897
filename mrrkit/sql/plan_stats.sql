-- Unrounded plan figures with the tier rank of the plan.
WITH u AS (SELECT DISTINCT * FROM customers)
SELECT plan,
       count(*) AS total,
       CAST(sum(churned) AS BIGINT) AS churned,
       avg(mrr) AS avg_mrr,
       avg(tenure_months) AS avg_tenure,
       sum(churned) / count(*) AS churn_rate,
       CASE plan WHEN 'Starter' THEN 1 WHEN 'Growth' THEN 2 WHEN 'Business' THEN 3 WHEN 'Enterprise' THEN 4 END AS tier_rank
FROM u GROUP BY plan
