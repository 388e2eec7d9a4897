-- Cohort survival at ages 0..12 per (plan, cohort).
WITH u AS (SELECT DISTINCT * FROM customers),
c AS (SELECT plan, strftime(signup_date, '%Y-%m') AS cohort, tenure_months FROM u),
ages AS (SELECT range AS month FROM range(0, 13))
SELECT c.plan, c.cohort, CAST(ages.month AS INTEGER) AS month,
       count(*) FILTER (WHERE c.tenure_months > ages.month) / count(*) AS retention
FROM c, ages
GROUP BY c.plan, c.cohort, ages.month
