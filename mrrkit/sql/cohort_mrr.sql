-- Billable MRR and paying customers per signup cohort and ledger month.
WITH b AS (SELECT DISTINCT * FROM mrr_events WHERE event_type IS NOT NULL AND event_type <> 'churned'),
u AS (SELECT DISTINCT customer_id, signup_date FROM customers)
SELECT strftime(u.signup_date, '%Y-%m') AS cohort_month, b.month,
       CAST(sum(b.mrr) AS BIGINT) AS mrr, count(DISTINCT b.customer_id) AS customers
FROM b JOIN u ON u.customer_id = b.customer_id
GROUP BY 1, 2
