-- Customers per exact tenure within a cohort, as a % of the count at the smallest tenure.
WITH u AS (SELECT DISTINCT * FROM customers),
g AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort_month, tenure_months, count(*) AS k
    FROM u WHERE tenure_months >= 0 GROUP BY 1, 2
),
f AS (
    SELECT *, first_value(k) OVER (PARTITION BY cohort_month ORDER BY tenure_months) AS k0 FROM g
)
SELECT cohort_month, tenure_months AS months_since_signup, k AS customers_remaining,
       ((2 * k * 100 * 10 + k0) // (2 * k0)) / 10.0 AS retention_rate_pct
FROM f
