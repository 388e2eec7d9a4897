-- Distinct customers that keep the snapshot's rules.
SELECT c.*
FROM (SELECT DISTINCT * FROM customers) c
JOIN plans p ON p.plan = c.plan
WHERE NOT ((c.churned = 1 AND c.churn_date IS NULL) OR (c.churned = 0 AND c.churn_date IS NOT NULL))
  AND c.mrr = p.price * c.seats
