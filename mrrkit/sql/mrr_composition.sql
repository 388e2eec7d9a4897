-- Monthly MRR per revenue event type as columns.
WITH d AS (SELECT DISTINCT * FROM mrr_events WHERE event_type IS NOT NULL)
SELECT CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_dt,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'new'), 0) AS BIGINT) AS new,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'recurring'), 0) AS BIGINT) AS recurring,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'expansion'), 0) AS BIGINT) AS expansion,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'contraction'), 0) AS BIGINT) AS contraction
FROM d GROUP BY month
