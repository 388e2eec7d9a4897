-- Movement type of each customer-month level against the nearest earlier month present.
WITH l AS (SELECT customer_id, month, CAST(sum(mrr) AS BIGINT) AS mrr FROM (SELECT DISTINCT * FROM mrr_events) GROUP BY 1, 2),
p AS (SELECT *, lag(mrr) OVER (PARTITION BY customer_id ORDER BY month) AS prev FROM l)
SELECT customer_id, month, mrr,
       CASE WHEN prev IS NULL OR prev = 0 THEN 'new'
            WHEN mrr > prev THEN 'expansion'
            WHEN mrr < prev THEN 'contraction'
            ELSE 'recurring' END AS event_type
FROM p
