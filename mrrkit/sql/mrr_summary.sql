-- Monthly MRR by event type, total and distinct customers over distinct rows.
WITH d AS (SELECT DISTINCT * FROM mrr_events)
SELECT month,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'recurring'), 0) AS BIGINT) AS recurring_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'new'), 0) AS BIGINT) AS new_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'expansion'), 0) AS BIGINT) AS expansion_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'contraction'), 0) AS BIGINT) AS contraction_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE event_type = 'churned'), 0) AS BIGINT) AS churned_mrr,
       CAST(sum(mrr) AS BIGINT) AS total_mrr,
       count(DISTINCT customer_id) AS active_customers
FROM d GROUP BY month
