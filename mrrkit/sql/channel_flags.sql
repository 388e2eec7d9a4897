-- Channel figures with the longest-tenure flag and the above-median-churn flag.
WITH u AS (SELECT DISTINCT * FROM customers WHERE channel IS NOT NULL),
s AS (
    SELECT channel, count(*) AS customers, avg(churned) AS churn_rate, avg(mrr) AS avg_mrr, avg(tenure_months) AS avg_tenure
    FROM u GROUP BY channel
)
SELECT s.*,
       row_number() OVER (ORDER BY avg_tenure DESC, channel) = 1 AS longest_tenure,
       churn_rate > (SELECT quantile_cont(churn_rate, 0.5) FROM s) AS above_median_churn
FROM s
