WITH paid AS (
    SELECT customer_id, CAST(month || '-01' AS DATE) AS m, sum(mrr) AS mrr
    FROM (SELECT DISTINCT * FROM mrr_events) GROUP BY ALL HAVING sum(mrr) > 0
),
starts AS (
    SELECT a.customer_id, a.m AS s,
        coalesce(min(b.m), DATE '9999-01-01') AS next_start
    FROM paid a LEFT JOIN paid b ON a.customer_id = b.customer_id AND b.m > a.m
        AND NOT EXISTS (SELECT 1 FROM paid p WHERE p.customer_id = b.customer_id AND p.m = b.m - INTERVAL 1 MONTH)
    WHERE NOT EXISTS (SELECT 1 FROM paid p WHERE p.customer_id = a.customer_id AND p.m = a.m - INTERVAL 1 MONTH)
    GROUP BY ALL
)
SELECT s.customer_id, CAST(row_number() OVER (PARTITION BY s.customer_id ORDER BY s.s) AS INTEGER) AS spell,
    strftime(s.s, '%Y-%m') AS start_month, strftime(max(p.m), '%Y-%m') AS end_month, CAST(count(*) AS INTEGER) AS months,
    CAST(sum(p.mrr) AS BIGINT) AS billed_mrr,
    CASE WHEN s.next_start < DATE '9999-01-01' THEN CAST(date_diff('month', max(p.m), s.next_start) - 1 AS INTEGER) END AS months_away
FROM starts s JOIN paid p ON p.customer_id = s.customer_id AND p.m >= s.s AND p.m < s.next_start
GROUP BY s.customer_id, s.s, s.next_start
