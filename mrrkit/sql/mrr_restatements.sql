WITH rows AS (SELECT DISTINCT * FROM mrr_events),
months AS (SELECT DISTINCT CAST(month || '-01' AS DATE) AS m FROM rows),
ends AS (SELECT CAST(unnest(generate_series(DATE '2000-01-01', date_trunc('month', max(CAST(loaded_at AS TIMESTAMP)))::DATE, INTERVAL 1 MONTH)) AS DATE) AS a FROM rows),
known AS (
    SELECT m, a, (SELECT coalesce(sum(r.mrr), 0) FROM rows r
                  WHERE r.month = strftime(m, '%Y-%m') AND CAST(r.loaded_at AS TIMESTAMP) < a + INTERVAL 1 MONTH) AS total
    FROM months JOIN ends ON a > m
)
SELECT strftime(m, '%Y-%m') AS month, strftime(a, '%Y-%m') AS as_of, CAST(total AS BIGINT) AS total_mrr,
    CAST(total - lag(total) OVER (PARTITION BY m ORDER BY a) AS BIGINT) AS restated_mrr,
    total / nullif(last_value(total) OVER (PARTITION BY m ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS complete_share
FROM known
