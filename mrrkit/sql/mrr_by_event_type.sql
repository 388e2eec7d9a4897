-- MRR per month and event type over distinct rows, untyped rows left out.
SELECT month, event_type, CAST(sum(mrr) AS BIGINT) AS mrr
FROM (SELECT DISTINCT * FROM mrr_events) WHERE event_type IS NOT NULL
GROUP BY month, event_type
