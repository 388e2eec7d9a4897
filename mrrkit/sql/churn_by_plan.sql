-- Per plan counts and half-up rounded rates, averages and LTV (total MRR / churned).
WITH u AS (SELECT DISTINCT * FROM customers),
g AS (
    SELECT plan, count(*) AS n, CAST(sum(churned) AS BIGINT) AS ch,
           CAST(sum(mrr) AS BIGINT) AS m, CAST(sum(tenure_months) AS BIGINT) AS t
    FROM u GROUP BY plan
)
SELECT plan,
       n AS total_customers,
       ch AS churned_customers,
       ((2 * ch * 100 * 100 + n) // (2 * n)) / 100.0 AS churn_rate_pct,
       sign(t) * ((2 * abs(t) * 10 + n) // (2 * n)) / 10.0 AS avg_tenure_months,
       ((2 * m + n) // (2 * n)) * 1.0 AS avg_mrr,
       CASE WHEN ch > 0 THEN ((2 * m + ch) // (2 * ch)) * 1.0 END AS estimated_ltv
FROM g
