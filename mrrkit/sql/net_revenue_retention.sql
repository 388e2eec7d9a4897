-- NRR over all pairs of a billable row and a next-calendar-month row of the same customer.
WITH d AS (SELECT DISTINCT * FROM mrr_events),
pairs AS (
    SELECT m1.month, m1.mrr AS start_mrr, m2.mrr AS end_mrr
    FROM d m1 JOIN d m2 ON m1.customer_id = m2.customer_id AND m2.month = strftime(strptime(m1.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m')
    WHERE m1.event_type <> 'churned'
),
g AS (SELECT month, CAST(sum(start_mrr) AS BIGINT) AS s, CAST(sum(end_mrr) AS BIGINT) AS e FROM pairs GROUP BY month)
SELECT month, s AS starting_mrr, e AS ending_mrr,
       CASE WHEN s <> 0 THEN sign(e) * sign(s) * ((2 * abs(e) * 100 * 10 + abs(s)) // (2 * abs(s))) / 10.0 END AS nrr_pct
FROM g
