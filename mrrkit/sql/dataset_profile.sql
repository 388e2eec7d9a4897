-- One-row profile of snapshot and ledger.
WITH u AS (SELECT DISTINCT * FROM customers)
SELECT count(*) AS customers,
       (SELECT count(*) FROM mrr_events) AS mrr_events,
       min(signup_date) AS first_signup,
       avg(churned) AS churn_rate,
       avg(mrr) AS avg_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE churned = 0), 0) AS BIGINT) AS active_mrr
FROM u
