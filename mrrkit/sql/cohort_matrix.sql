-- Survival of the 18 latest cohorts, one column per age.
WITH u AS (SELECT DISTINCT * FROM customers),
c AS (SELECT strftime(signup_date, '%Y-%m') AS cohort, tenure_months AS t FROM u),
w AS (
    SELECT cohort,
           count(*) FILTER (WHERE t > 0) / count(*) AS M0,
           count(*) FILTER (WHERE t > 1) / count(*) AS M1,
           count(*) FILTER (WHERE t > 2) / count(*) AS M2,
           count(*) FILTER (WHERE t > 3) / count(*) AS M3,
           count(*) FILTER (WHERE t > 4) / count(*) AS M4,
           count(*) FILTER (WHERE t > 5) / count(*) AS M5,
           count(*) FILTER (WHERE t > 6) / count(*) AS M6,
           count(*) FILTER (WHERE t > 7) / count(*) AS M7,
           count(*) FILTER (WHERE t > 8) / count(*) AS M8,
           count(*) FILTER (WHERE t > 9) / count(*) AS M9,
           count(*) FILTER (WHERE t > 10) / count(*) AS M10,
           count(*) FILTER (WHERE t > 11) / count(*) AS M11,
           count(*) FILTER (WHERE t > 12) / count(*) AS M12
    FROM c GROUP BY cohort
)
SELECT * FROM w ORDER BY cohort DESC LIMIT 18
