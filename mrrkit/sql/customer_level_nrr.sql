-- NRR on customer-month levels: each customer counts once per month.
WITH d AS (SELECT DISTINCT * FROM mrr_events),
l AS (
    SELECT customer_id, month, sum(mrr) AS level,
           bool_or(event_type IS NOT NULL AND event_type <> 'churned') AS billable
    FROM d GROUP BY customer_id, month
),
g AS (
    SELECT m1.month, CAST(sum(m1.level) AS BIGINT) AS s, CAST(sum(m2.level) AS BIGINT) AS e
    FROM l m1 JOIN l m2 ON m1.customer_id = m2.customer_id AND m2.month = strftime(strptime(m1.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m')
    WHERE m1.billable
    GROUP BY m1.month
)
SELECT month, s AS starting_mrr, e AS ending_mrr,
       CASE WHEN s <> 0 THEN sign(e) * sign(s) * ((2 * abs(e) * 100 * 10 + abs(s)) // (2 * abs(s))) / 10.0 END AS nrr_pct
FROM g
