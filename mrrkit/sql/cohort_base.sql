-- Signup month of each customer.
SELECT DISTINCT customer_id, strftime(signup_date, '%Y-%m') AS cohort_month, tenure_months, churned, plan, mrr
FROM customers
