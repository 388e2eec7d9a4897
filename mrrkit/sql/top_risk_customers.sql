-- The 100 active customers with the highest given churn probability.
WITH a AS (SELECT DISTINCT customer_id, plan, mrr FROM customers WHERE churned = 0),
j AS (SELECT a.customer_id, a.plan, a.mrr, s.churn_probability FROM churn_scores s JOIN a USING (customer_id)),
r AS (SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS INTEGER) AS rank, * FROM j)
SELECT rank, customer_id, plan, mrr, churn_probability FROM r WHERE rank <= 100
