-- Calendar months of each customer's subscription.
WITH u AS (SELECT DISTINCT customer_id, signup_date, churn_date FROM customers),
r AS (
    SELECT customer_id, CAST(date_trunc('month', signup_date) AS TIMESTAMP) AS s,
           CAST(date_trunc('month', coalesce(churn_date, DATE '2024-12-31')) AS TIMESTAMP) AS e
    FROM u
)
SELECT customer_id, strftime(unnest(generate_series(s, e, INTERVAL 1 MONTH)), '%Y-%m') AS month
FROM r WHERE s <= e
