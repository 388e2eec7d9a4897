-- Snapshot MRR x tenure per customer.
SELECT DISTINCT customer_id, plan, channel, mrr, tenure_months, CAST(mrr * tenure_months AS BIGINT) AS ltv
FROM customers
