-- Paid months that follow a paid month, by price change, and who is gone six months on.
WITH u AS (SELECT DISTINCT * FROM customers),
spine AS (
    SELECT u.*, unnest(generate_series(CAST(date_trunc('month', signup_date) AS TIMESTAMP),
               CAST(date_trunc('month', coalesce(churn_date, DATE '2024-12-31')) AS TIMESTAMP), INTERVAL 1 MONTH)) AS m
    FROM u
),
moves AS (SELECT DISTINCT * FROM plan_changes WHERE plan IS NOT NULL),
ranked AS (
    SELECT s.customer_id, s.m, s.churn_date, coalesce(p.plan, s.plan) AS plan,
           row_number() OVER (PARTITION BY s.customer_id, s.m ORDER BY p.month DESC NULLS LAST) AS turn
    FROM spine s LEFT JOIN moves p ON p.customer_id = s.customer_id AND p.month <= strftime(s.m, '%Y-%m')
),
paid AS (
    SELECT r.*, price FROM ranked r JOIN plans USING (plan)
    WHERE turn = 1 AND (churn_date IS NULL OR m < date_trunc('month', churn_date))
)
SELECT a.plan AS from_plan, CASE WHEN b.price > a.price THEN 'upgrade' WHEN b.price < a.price THEN 'downgrade' ELSE 'stay' END AS move,
       count(*) AS customer_months, count(*) FILTER (WHERE l.m IS NULL) AS lost, count(*) FILTER (WHERE l.m IS NULL) / count(*) AS lost_share
FROM paid a JOIN paid b ON b.customer_id = a.customer_id AND b.m = a.m + INTERVAL 1 MONTH
LEFT JOIN paid l ON l.customer_id = b.customer_id AND l.m = b.m + INTERVAL 6 MONTH
WHERE b.m BETWEEN TIMESTAMP '2022-02-01' AND TIMESTAMP '2024-06-01'
GROUP BY ALL
