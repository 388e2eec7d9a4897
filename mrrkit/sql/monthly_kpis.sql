-- Monthly total MRR, customers, billable MRR and NRR side by side.
WITH d AS (SELECT DISTINCT * FROM mrr_events),
s AS (SELECT month, CAST(sum(mrr) AS BIGINT) AS total_mrr, count(DISTINCT customer_id) AS active_customers FROM d GROUP BY month),
b AS (SELECT month, CAST(sum(mrr) AS BIGINT) AS billable_mrr FROM d WHERE event_type <> 'churned' GROUP BY month),
pairs AS (
    SELECT m1.month, m1.mrr AS start_mrr, m2.mrr AS end_mrr
    FROM d m1 JOIN d m2 ON m1.customer_id = m2.customer_id AND m2.month = strftime(strptime(m1.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m')
    WHERE m1.event_type <> 'churned'
),
n AS (
    SELECT month, CAST(sum(start_mrr) AS BIGINT) AS st, CAST(sum(end_mrr) AS BIGINT) AS en FROM pairs GROUP BY month
)
SELECT s.month, s.total_mrr, s.active_customers, coalesce(b.billable_mrr, 0) AS billable_mrr,
       CASE WHEN n.st <> 0 THEN sign(n.en) * sign(n.st) * ((2 * abs(n.en) * 100 * 10 + abs(n.st)) // (2 * abs(n.st))) / 10.0 END AS nrr_pct
FROM s LEFT JOIN b ON b.month = s.month LEFT JOIN n ON n.month = s.month
