-- Per channel (null is a group) counts, half-up rounded rates and revenue generated.
WITH u AS (SELECT DISTINCT * FROM customers),
g AS (
    SELECT channel, count(*) AS n, CAST(sum(churned) AS BIGINT) AS ch,
           CAST(sum(mrr) AS BIGINT) AS m, CAST(sum(tenure_months) AS BIGINT) AS t,
           CAST(sum(mrr * tenure_months) AS BIGINT) AS rev
    FROM u GROUP BY channel
)
SELECT channel,
       n AS total_customers,
       ch AS churned_customers,
       ((2 * ch * 100 * 100 + n) // (2 * n)) / 100.0 AS churn_rate_pct,
       ((2 * m + n) // (2 * n)) * 1.0 AS avg_mrr,
       sign(t) * ((2 * abs(t) * 10 + n) // (2 * n)) / 10.0 AS avg_tenure_months,
       rev AS total_revenue_generated
FROM g
