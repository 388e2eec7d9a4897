-- Ledger-billed revenue per ledger customer beside the snapshot lifetime value.
WITH d AS (SELECT DISTINCT * FROM mrr_events),
g AS (
    SELECT customer_id, min(month) AS first_month, max(month) AS last_month,
           count(DISTINCT month) AS months, CAST(sum(mrr) AS BIGINT) AS billed_mrr
    FROM d GROUP BY customer_id
),
u AS (SELECT DISTINCT customer_id, mrr, tenure_months FROM customers)
SELECT g.*, CAST(u.mrr * u.tenure_months AS BIGINT) AS snapshot_ltv
FROM g LEFT JOIN u ON u.customer_id = g.customer_id
