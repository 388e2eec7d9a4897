-- Distinct rows, customers, months and MRR per event type (null included).
SELECT event_type, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       count(DISTINCT month) AS months, CAST(sum(mrr) AS BIGINT) AS mrr
FROM (SELECT DISTINCT * FROM mrr_events) GROUP BY event_type
