-- Row counts, late rows (over 30 days after month end) and largest delay per month.
WITH r AS (
    SELECT month,
           epoch(loaded_at) - epoch(CAST(strptime(month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS TIMESTAMP)) AS delay
    FROM mrr_events
)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE delay > 30 * 86400) AS late_rows,
       max(delay) / 86400.0 AS max_delay_days
FROM r GROUP BY month
