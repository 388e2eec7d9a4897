-- Churn flag and tenure (whole 30-day periods, floored) recomputed at 2024-12-31.
SELECT DISTINCT
    customer_id,
    CAST(churn_date IS NOT NULL AS INTEGER) AS churned,
    CAST(floor(date_diff('day', signup_date, coalesce(churn_date, DATE '2024-12-31')) / 30) AS INTEGER) AS tenure_months
FROM customers
