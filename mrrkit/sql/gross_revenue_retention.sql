-- Gross revenue retention per calendar month from the MRR bridge.
WITH b AS (
WITH d AS (SELECT DISTINCT * FROM mrr_events),
l AS (SELECT customer_id, month, sum(mrr) AS level FROM d GROUP BY 1, 2),
months AS (
    SELECT strftime(DATE '2022-01-01' + to_months(CAST(i AS INTEGER)), '%Y-%m') AS month,
           strftime(DATE '2022-01-01' + to_months(CAST(i - 1 AS INTEGER)), '%Y-%m') AS prev_month
    FROM range(0, 36) t(i)
),
cust AS (SELECT DISTINCT customer_id FROM l),
grid AS (
    SELECT months.month, cust.customer_id,
           CASE WHEN months.month = '2022-01' THEN 0 ELSE coalesce(lp.level, 0) END AS p,
           coalesce(lc.level, 0) AS c
    FROM months CROSS JOIN cust
    LEFT JOIN l lc ON lc.customer_id = cust.customer_id AND lc.month = months.month
    LEFT JOIN l lp ON lp.customer_id = cust.customer_id AND lp.month = months.prev_month
)
SELECT month,
       CAST(sum(p) AS BIGINT) AS opening_mrr,
       CAST(sum(CASE WHEN p = 0 AND c > 0 THEN c ELSE 0 END) AS BIGINT) AS new_mrr,
       CAST(sum(CASE WHEN p > 0 AND c > p THEN c - p ELSE 0 END) AS BIGINT) AS expansion_mrr,
       CAST(sum(CASE WHEN p > 0 AND c > 0 AND c < p THEN p - c ELSE 0 END) AS BIGINT) AS contraction_mrr,
       CAST(sum(CASE WHEN p > 0 AND c = 0 THEN p ELSE 0 END) AS BIGINT) AS churned_mrr,
       CAST(sum(c) AS BIGINT) AS closing_mrr
FROM grid GROUP BY month
)
SELECT month, opening_mrr, opening_mrr - contraction_mrr - churned_mrr AS retained_mrr,
       CASE WHEN opening_mrr <> 0 THEN
           sign(opening_mrr - contraction_mrr - churned_mrr) * sign(opening_mrr)
           * ((2 * abs(opening_mrr - contraction_mrr - churned_mrr) * 100 * 10 + abs(opening_mrr)) // (2 * abs(opening_mrr))) / 10.0
       END AS grr_pct
FROM b
