-- Logo churn: customers paying the month before who pay nothing this month, 2022-02..2024-12.
WITH d AS (SELECT DISTINCT * FROM mrr_events),
l AS (SELECT customer_id, month, sum(mrr) AS level FROM d GROUP BY 1, 2),
months AS (
    SELECT strftime(DATE '2022-01-01' + to_months(CAST(i AS INTEGER)), '%Y-%m') AS month,
           strftime(DATE '2022-01-01' + to_months(CAST(i - 1 AS INTEGER)), '%Y-%m') AS prev_month
    FROM range(1, 36) t(i)
),
cust AS (SELECT DISTINCT customer_id FROM l),
grid AS (
    SELECT months.month, coalesce(lp.level, 0) AS p, coalesce(lc.level, 0) AS c
    FROM months CROSS JOIN cust
    LEFT JOIN l lc ON lc.customer_id = cust.customer_id AND lc.month = months.month
    LEFT JOIN l lp ON lp.customer_id = cust.customer_id AND lp.month = months.prev_month
),
g AS (
    SELECT month, count(*) FILTER (WHERE p > 0) AS s, count(*) FILTER (WHERE p > 0 AND c = 0) AS k
    FROM grid GROUP BY month
)
SELECT month, s AS starting_customers, k AS churned_customers, CASE WHEN s > 0 THEN k / s END AS churn_rate FROM g
