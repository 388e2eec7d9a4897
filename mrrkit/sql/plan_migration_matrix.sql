-- Customers paying in two months running, by their plan in each.
WITH u AS (SELECT DISTINCT * FROM customers),
spine AS (
    SELECT u.*, unnest(generate_series(CAST(date_trunc('month', signup_date) AS TIMESTAMP),
               CAST(date_trunc('month', coalesce(churn_date, DATE '2024-12-31')) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
    FROM u
),
moves AS (SELECT DISTINCT * FROM plan_changes WHERE plan IS NOT NULL),
ranked AS (
    SELECT s.customer_id, s.m, s.seats, s.churn_date, coalesce(p.plan, s.plan) AS plan,
           row_number() OVER (PARTITION BY s.customer_id, s.m ORDER BY p.month DESC NULLS LAST) AS turn
    FROM spine s LEFT JOIN moves p ON p.customer_id = s.customer_id AND p.month <= strftime(s.m, '%Y-%m')
),
paid AS (
    SELECT * FROM ranked
    WHERE turn = 1 AND (churn_date IS NULL OR m < date_trunc('month', churn_date))
)
SELECT strftime(b.m, '%Y-%m') AS month, a.plan AS from_plan, b.plan AS to_plan, count(*) AS customers
FROM paid a JOIN paid b ON b.customer_id = a.customer_id AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY ALL
