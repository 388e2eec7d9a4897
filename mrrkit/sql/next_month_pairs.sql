-- NRR pair sums per customer and starting month.
WITH d AS (SELECT DISTINCT * FROM mrr_events)
SELECT m1.customer_id, m1.month, CAST(sum(m1.mrr) AS BIGINT) AS starting_mrr, CAST(sum(m2.mrr) AS BIGINT) AS ending_mrr
FROM d m1 JOIN d m2
  ON m1.customer_id = m2.customer_id
 AND m2.month = strftime(strptime(m1.month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m')
WHERE m1.event_type <> 'churned'
GROUP BY m1.customer_id, m1.month
