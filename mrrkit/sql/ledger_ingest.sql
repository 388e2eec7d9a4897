-- Every (customer, month, rule) the raw ledger breaks.
WITH counted AS (
    SELECT customer_id, month, plan, channel, mrr, event_type, loaded_at, count(*) AS copies
    FROM mrr_events GROUP BY ALL
),
ends AS (SELECT customer_id, min(month) AS first_month, max(month) AS last_month FROM counted GROUP BY 1),
present AS (SELECT DISTINCT customer_id, month FROM counted),
expected AS (
    SELECT customer_id,
           strftime(unnest(generate_series(CAST(strptime(first_month || '-01', '%Y-%m-%d') AS TIMESTAMP),
                                           CAST(strptime(last_month || '-01', '%Y-%m-%d') AS TIMESTAMP),
                                           INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM ends
)
SELECT DISTINCT customer_id, month, 'repeated_row' AS rule FROM counted WHERE copies > 1
UNION ALL
SELECT customer_id, month, 'repeated_key' FROM counted GROUP BY customer_id, month HAVING count(*) > 1
UNION ALL
SELECT e.customer_id, e.month, 'gap' FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.customer_id = e.customer_id AND p.month = e.month)
UNION ALL
SELECT DISTINCT c.customer_id, c.month, 'churn_not_last' FROM counted c JOIN ends USING (customer_id)
    WHERE c.event_type = 'churned' AND c.month < ends.last_month
UNION ALL
SELECT DISTINCT customer_id, month, 'churn_nonzero' FROM counted WHERE event_type = 'churned' AND mrr <> 0
UNION ALL
SELECT DISTINCT customer_id, month, 'null_event_type' FROM counted WHERE event_type IS NULL
