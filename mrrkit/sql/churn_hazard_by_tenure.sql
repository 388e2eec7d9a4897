-- Kaplan-Meier estimate per plan over exact tenures.
WITH u AS (SELECT DISTINCT * FROM customers),
t AS (SELECT DISTINCT plan, tenure_months FROM u WHERE tenure_months >= 0),
r AS (
    SELECT t.plan, t.tenure_months, count(*) AS at_risk,
           count(*) FILTER (WHERE u.tenure_months = t.tenure_months AND u.churned = 1) AS churned_customers
    FROM t JOIN u ON u.plan = t.plan AND u.tenure_months >= t.tenure_months
    GROUP BY ALL
)
SELECT *, churned_customers / at_risk AS hazard,
       product(1 - churned_customers / at_risk) OVER (PARTITION BY plan ORDER BY tenure_months) AS survival
FROM r
