-- Monthly MRR changes of paying customers, split by whether their plan changed.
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
),
priced AS (
    SELECT paid.*, price * greatest(1, seats + coalesce(seat_delta, 0)) AS mrr
    FROM paid JOIN plans p ON p.plan = paid.plan
    LEFT JOIN (SELECT DISTINCT * FROM seat_changes) s ON s.customer_id = paid.customer_id AND s.month = strftime(m, '%Y-%m')
),
pairs AS (
    SELECT strftime(b.m, '%Y-%m') AS month, a.plan <> b.plan AS moved, b.mrr - a.mrr AS change
    FROM priced a JOIN priced b ON b.customer_id = a.customer_id AND b.m = a.m + INTERVAL 1 MONTH
)
SELECT month,
       CAST(coalesce(sum(change) FILTER (WHERE moved AND change > 0), 0) AS BIGINT) AS plan_expansion_mrr,
       CAST(coalesce(-sum(change) FILTER (WHERE moved AND change < 0), 0) AS BIGINT) AS plan_contraction_mrr,
       CAST(coalesce(sum(change) FILTER (WHERE NOT moved AND change > 0), 0) AS BIGINT) AS seat_expansion_mrr,
       CAST(coalesce(-sum(change) FILTER (WHERE NOT moved AND change < 0), 0) AS BIGINT) AS seat_contraction_mrr
FROM pairs GROUP BY month
