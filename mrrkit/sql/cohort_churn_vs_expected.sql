-- Observed churn of each cohort against the sum of its customers' hazards.
WITH u AS (SELECT DISTINCT customer_id, signup_date, plan, tenure_months, churned FROM customers WHERE tenure_months >= 0),
t AS (SELECT DISTINCT plan, tenure_months FROM u),
h AS (
    SELECT t.plan, t.tenure_months, count(*) FILTER (WHERE u.tenure_months = t.tenure_months AND u.churned = 1) / count(*) AS hazard
    FROM t JOIN u ON u.plan = t.plan AND u.tenure_months >= t.tenure_months GROUP BY ALL
),
e AS (
    SELECT u.customer_id, any_value(u.signup_date) AS signup_date, any_value(u.churned) AS churned, sum(hazard) AS expected
    FROM u JOIN h ON h.plan = u.plan AND h.tenure_months <= u.tenure_months GROUP BY u.customer_id
)
SELECT strftime(signup_date, '%Y-%m') AS cohort, count(*) AS customers, count(*) FILTER (WHERE churned = 1) AS churned_customers,
       sum(expected) AS expected_churned, count(*) FILTER (WHERE churned = 1) / nullif(sum(expected), 0) AS churn_ratio
FROM e GROUP BY ALL
